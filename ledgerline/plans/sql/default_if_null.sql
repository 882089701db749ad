SELECT branch_code, coalesce(CAST(branch_zip AS VARCHAR), '99999') AS branch_zip FROM branch_feed
