WITH txn AS (
    SELECT transaction_id, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, received_at
    FROM (SELECT transaction_id, received_at, transaction_value, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, transaction_value NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
)
SELECT transaction_id, transaction_value FROM txn ORDER BY transaction_value DESC NULLS LAST, transaction_id
