WITH cust AS (
    SELECT ssn, array_to_string(list_transform(string_split(first_name, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS first_name, lower(middle_name) AS middle_name, last_name, credit_card_no, cust_city, cust_state, cust_country, cust_zip, '(880)' || substr(CAST(cust_phone AS VARCHAR), 1, 3) || '-' || substr(CAST(cust_phone AS VARCHAR), 4, 4) AS cust_phone, cust_email, last_updated, concat_ws(', ', street_name, apt_no) AS full_street_address
    FROM (SELECT ssn, first_name, middle_name, last_name, credit_card_no, street_name, apt_no, cust_city, cust_state, cust_country, cust_zip, cust_phone, cust_email, last_updated, row_number() OVER (PARTITION BY ssn ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC, first_name NULLS FIRST, middle_name NULLS FIRST, last_name NULLS FIRST, credit_card_no NULLS FIRST, street_name NULLS FIRST, apt_no NULLS FIRST, cust_city NULLS FIRST, cust_state NULLS FIRST, cust_country NULLS FIRST, cust_zip NULLS FIRST, cust_phone NULLS FIRST, cust_email NULLS FIRST, last_updated NULLS FIRST) AS rn FROM customer_feed)
    WHERE rn = 1
)
SELECT * FROM cust WHERE lower(first_name) = lower('norulsel') AND right(CAST(ssn AS VARCHAR), 4) = '0004'
