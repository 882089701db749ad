WITH txn AS (
    SELECT transaction_id, transaction_type, received_at
    FROM (SELECT transaction_id, received_at, transaction_type, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, transaction_type NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
)
SELECT transaction_type, count(*) AS transaction_count FROM txn WHERE transaction_type IS NOT NULL
GROUP BY 1 ORDER BY transaction_count DESC, transaction_type
