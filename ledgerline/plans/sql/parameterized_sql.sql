WITH txn AS (
    SELECT transaction_id, branch_code, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, received_at
    FROM (SELECT transaction_id, received_at, branch_code, transaction_value, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, branch_code NULLS FIRST, transaction_value NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
), br AS (
    SELECT branch_code, branch_state
    FROM (SELECT branch_code, branch_state, last_updated, row_number() OVER (PARTITION BY branch_code ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC, branch_state NULLS FIRST, last_updated NULLS FIRST) AS rn FROM branch_feed)
    WHERE rn = 1
)
SELECT 'CA' AS branch_state, count(*) AS transaction_count, CAST(sum(t.transaction_value) AS DECIMAL(28,2)) AS total_value
FROM txn t JOIN br b ON t.branch_code = b.branch_code
WHERE lower(b.branch_state) = 'ca'
GROUP BY 1
