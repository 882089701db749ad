WITH txn AS (
    SELECT transaction_id, transaction_type, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, received_at
    FROM (SELECT transaction_id, received_at, transaction_type, transaction_value, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, transaction_type NULLS FIRST, transaction_value NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
)
SELECT transaction_type, count(transaction_value) AS transaction_count, CAST(sum(transaction_value) AS DECIMAL(28,2)) AS total_value
FROM txn GROUP BY 1
