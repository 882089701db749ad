WITH txn AS (
    SELECT transaction_id, credit_card_no, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, received_at
    FROM (SELECT transaction_id, received_at, credit_card_no, transaction_value, year, month, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, transaction_value NULLS FIRST, year NULLS FIRST, month NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
), cust AS (
    SELECT ssn, credit_card_no, cust_zip
    FROM (SELECT ssn, credit_card_no, cust_zip, last_updated, row_number() OVER (PARTITION BY ssn ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC, credit_card_no NULLS FIRST, cust_zip NULLS FIRST, last_updated NULLS FIRST) AS rn FROM customer_feed)
    WHERE rn = 1
)
SELECT CASE WHEN length(trim(c.cust_zip)) < 5 THEN lpad(trim(c.cust_zip), 5, '0') ELSE trim(c.cust_zip) END AS cust_zip, t.year, t.month, count(*) AS transaction_count,
       CAST(sum(t.transaction_value) AS DECIMAL(28,2)) AS total_value
FROM txn t JOIN cust c ON t.credit_card_no = c.credit_card_no
WHERE c.cust_zip IS NOT NULL AND t.month IS NOT NULL GROUP BY 1, 2, 3
