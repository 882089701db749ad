WITH txn AS (
    SELECT transaction_id, branch_code, transaction_type, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, received_at
    FROM (SELECT transaction_id, received_at, branch_code, transaction_type, transaction_value, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, branch_code NULLS FIRST, transaction_type NULLS FIRST, transaction_value NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
), totals AS (
    SELECT branch_code, CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS total_value
    FROM txn WHERE branch_code IS NOT NULL AND lower(transaction_type) = lower('Healthcare') GROUP BY 1
), top AS (
    SELECT CAST(row_number() OVER (ORDER BY total_value DESC, branch_code) AS INTEGER) AS rank, branch_code, total_value
    FROM totals ORDER BY total_value DESC, branch_code LIMIT 10
)
SELECT branch_code, total_value FROM top WHERE rank = 1
