WITH cust AS (
    SELECT ssn, array_to_string(list_transform(string_split(first_name, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS first_name
    FROM (SELECT ssn, first_name, last_updated, row_number() OVER (PARTITION BY ssn ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC, first_name NULLS FIRST, last_updated NULLS FIRST) AS rn FROM customer_feed)
    WHERE rn = 1
), req AS (
    SELECT DISTINCT request_id, first_name, ssn_last4, new_zip, requested_at FROM zip_change
), reqk AS (
    SELECT *, lower(trim(first_name)) AS fn,
           CASE WHEN regexp_full_match(trim(new_zip), '[0-9]{5}') THEN trim(new_zip)
                WHEN regexp_full_match(trim(new_zip), '[0-9]{4}') THEN '0' || trim(new_zip) END AS vzip
    FROM req
), pairs AS (
    SELECT r.request_id, r.requested_at, r.vzip, c.ssn
    FROM reqk r JOIN cust c ON r.fn = lower(trim(c.first_name)) AND r.ssn_last4 = right(CAST(c.ssn AS VARCHAR), 4)
    WHERE r.vzip IS NOT NULL
), winners AS (
    SELECT ssn, request_id, vzip FROM (
        SELECT *, row_number() OVER (PARTITION BY ssn ORDER BY requested_at DESC, request_id DESC) AS rn FROM pairs)
    WHERE rn = 1
)
SELECT request_id, first_name, ssn_last4, new_zip, requested_at,
       CASE WHEN vzip IS NULL THEN 'bad_zip'
            WHEN request_id NOT IN (SELECT request_id FROM pairs) THEN 'no_match'
            ELSE 'superseded' END AS reason
FROM reqk
WHERE request_id NOT IN (SELECT request_id FROM winners)
