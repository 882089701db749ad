SELECT ssn, CAST(cust_phone AS VARCHAR) AS cust_phone FROM customer_feed
