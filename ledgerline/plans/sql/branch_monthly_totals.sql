WITH txn AS (
    SELECT transaction_id, branch_code, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, received_at
    FROM (SELECT transaction_id, received_at, branch_code, transaction_value, year, month, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, branch_code NULLS FIRST, transaction_value NULLS FIRST, year NULLS FIRST, month NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
)
SELECT branch_code, year, month, count(*) AS transaction_count, CAST(sum(transaction_value) AS DECIMAL(28,2)) AS total_value
FROM txn WHERE branch_code IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3
