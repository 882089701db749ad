WITH txn AS (
    SELECT transaction_id, cust_ssn, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, received_at
    FROM (SELECT transaction_id, received_at, cust_ssn, transaction_value, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, cust_ssn NULLS FIRST, transaction_value NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
)
SELECT cust_ssn, CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS total_value FROM txn WHERE cust_ssn IS NOT NULL GROUP BY 1
