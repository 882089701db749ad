WITH cust AS (
    SELECT ssn, cust_state
    FROM (SELECT ssn, cust_state, last_updated, row_number() OVER (PARTITION BY ssn ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC, cust_state NULLS FIRST, last_updated NULLS FIRST) AS rn FROM customer_feed)
    WHERE rn = 1
)
SELECT cust_state, count(*) AS customer_count FROM cust WHERE cust_state IS NOT NULL
GROUP BY 1 ORDER BY customer_count DESC, cust_state
