SELECT ssn,
           array_to_string(list_transform(string_split(first_name, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS first_name,
           lower(middle_name) AS middle_name, last_name, credit_card_no, cust_city, cust_state, cust_country, cust_zip,
           '(880)' || substr(CAST(cust_phone AS VARCHAR), 1, 3) || '-' || substr(CAST(cust_phone AS VARCHAR), 4, 4) AS cust_phone,
           cust_email, last_updated, concat_ws(', ', street_name, apt_no) AS full_street_address
FROM customer_feed
