WITH txn AS (
    SELECT transaction_id, credit_card_no, branch_code, received_at
    FROM (SELECT transaction_id, received_at, credit_card_no, branch_code, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, branch_code NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
), f AS (
    SELECT transaction_id, credit_card_no, branch_code,
           credit_card_no NOT IN (SELECT credit_card_no FROM customer_feed WHERE credit_card_no IS NOT NULL) AS missing_card,
           branch_code IS NULL OR branch_code NOT IN (SELECT branch_code FROM branch_feed WHERE branch_code IS NOT NULL) AS missing_branch
    FROM txn
)
SELECT * FROM f WHERE missing_card OR missing_branch
