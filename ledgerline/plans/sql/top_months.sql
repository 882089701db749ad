WITH txn AS (
    SELECT transaction_id, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, CAST(month AS INTEGER) AS month, received_at
    FROM (SELECT transaction_id, received_at, transaction_value, month, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, transaction_value NULLS FIRST, month NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
), totals AS (
    SELECT month, CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS total_value
    FROM txn WHERE month IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, month) AS INTEGER) AS rank, month, total_value
FROM totals ORDER BY total_value DESC, month LIMIT 3
