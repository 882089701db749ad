WITH cust AS (
    SELECT ssn, array_to_string(list_transform(string_split(first_name, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS first_name, lower(middle_name) AS middle_name, last_name, credit_card_no, cust_city, cust_state, cust_country, cust_zip, '(880)' || substr(CAST(cust_phone AS VARCHAR), 1, 3) || '-' || substr(CAST(cust_phone AS VARCHAR), 4, 4) AS cust_phone, cust_email, last_updated, concat_ws(', ', street_name, apt_no) AS full_street_address
    FROM (SELECT ssn, first_name, middle_name, last_name, credit_card_no, street_name, apt_no, cust_city, cust_state, cust_country, cust_zip, cust_phone, cust_email, last_updated, row_number() OVER (PARTITION BY ssn ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC, first_name NULLS FIRST, middle_name NULLS FIRST, last_name NULLS FIRST, credit_card_no NULLS FIRST, street_name NULLS FIRST, apt_no NULLS FIRST, cust_city NULLS FIRST, cust_state NULLS FIRST, cust_country NULLS FIRST, cust_zip NULLS FIRST, cust_phone NULLS FIRST, cust_email NULLS FIRST, last_updated NULLS FIRST) AS rn FROM customer_feed)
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
SELECT c.ssn, c.first_name, c.middle_name, c.last_name, c.credit_card_no, c.cust_city, c.cust_state, c.cust_country,
       coalesce(w.vzip, c.cust_zip) AS cust_zip, c.cust_phone, c.cust_email, c.last_updated, c.full_street_address
FROM cust c LEFT JOIN winners w ON c.ssn = w.ssn
