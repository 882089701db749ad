WITH txn AS (
    SELECT transaction_id, credit_card_no, transaction_type, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, received_at
    FROM (SELECT transaction_id, received_at, credit_card_no, transaction_type, transaction_value, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, transaction_type NULLS FIRST, transaction_value NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
)
SELECT transaction_id, credit_card_no, transaction_type, transaction_value FROM txn WHERE lower(transaction_type) = 'healthcare'
