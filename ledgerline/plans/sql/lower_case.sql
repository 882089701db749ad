SELECT ssn, lower(middle_name) AS middle_name FROM customer_feed
