SELECT ssn, concat_ws(', ', street_name, apt_no) AS full_street_address FROM customer_feed
