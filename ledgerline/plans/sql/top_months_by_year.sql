WITH txn AS (
    SELECT transaction_id, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, received_at
    FROM (SELECT transaction_id, received_at, transaction_value, year, month, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, transaction_value NULLS FIRST, year NULLS FIRST, month NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
), totals AS (
    SELECT year, month, CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS total_value
    FROM txn WHERE month IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, year, month) AS INTEGER) AS rank, year, month, total_value
FROM totals ORDER BY total_value DESC, year, month LIMIT 3
