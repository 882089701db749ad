SELECT ssn, '(880)' || substr(CAST(cust_phone AS VARCHAR), 1, 3) || '-' || substr(CAST(cust_phone AS VARCHAR), 4, 4) AS cust_phone FROM customer_feed
