WITH c AS (SELECT branch_code, branch_name, branch_street, branch_city, branch_state,
           coalesce(CAST(branch_zip AS VARCHAR), '99999') AS branch_zip,
           '(' || substr(branch_phone, 1, 3) || ')' || substr(branch_phone, 4, 3) || '-' || substr(branch_phone, 7, 4) AS branch_phone,
           last_updated, CAST(last_updated AS TIMESTAMPTZ) AS valid_from FROM branch_feed),
v AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_code, valid_from ORDER BY branch_name NULLS FIRST,
        branch_street NULLS FIRST, branch_city NULLS FIRST, branch_state NULLS FIRST, branch_zip NULLS FIRST, branch_phone NULLS FIRST,
        last_updated NULLS FIRST) AS rn FROM c)
    WHERE rn = 1)
SELECT *, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY branch_code ORDER BY valid_from)
