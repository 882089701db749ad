WITH txn AS (
    SELECT transaction_id, transaction_type, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, received_at
    FROM (SELECT transaction_id, received_at, transaction_type, transaction_value, year, month, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, transaction_type NULLS FIRST, transaction_value NULLS FIRST, year NULLS FIRST, month NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
), m AS (
    SELECT upper(substr(transaction_type, 1, 1)) || lower(substr(transaction_type, 2)) AS transaction_type, year, month, count(*) AS transaction_count,
           CAST(sum(transaction_value) AS DECIMAL(28,2)) AS total_value
    FROM txn WHERE transaction_type IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.transaction_type, a.year, a.month, a.transaction_count, a.total_value,
       CAST(a.total_value - p.total_value AS DECIMAL(29,2)) AS value_change
FROM m a LEFT JOIN m p ON a.transaction_type = p.transaction_type AND a.year * 12 + a.month = p.year * 12 + p.month + 1
