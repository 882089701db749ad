SELECT branch_code, branch_name, branch_street, branch_city, branch_state,
           coalesce(CAST(branch_zip AS VARCHAR), '99999') AS branch_zip,
           '(' || substr(branch_phone, 1, 3) || ')' || substr(branch_phone, 4, 3) || '-' || substr(branch_phone, 7, 4) AS branch_phone,
           last_updated
FROM branch_feed
