WITH txn AS (
    SELECT transaction_id, credit_card_no, branch_code, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, received_at
    FROM (SELECT transaction_id, received_at, credit_card_no, branch_code, transaction_value, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, branch_code NULLS FIRST, transaction_value NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
), cust AS (
    SELECT ssn, credit_card_no
    FROM (SELECT ssn, credit_card_no, last_updated, row_number() OVER (PARTITION BY ssn ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC, credit_card_no NULLS FIRST, last_updated NULLS FIRST) AS rn FROM customer_feed)
    WHERE rn = 1
), br AS (
    SELECT branch_code, branch_name
    FROM (SELECT branch_code, branch_name, last_updated, row_number() OVER (PARTITION BY branch_code ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC, branch_name NULLS FIRST, last_updated NULLS FIRST) AS rn FROM branch_feed)
    WHERE rn = 1
)
SELECT t.transaction_id, t.credit_card_no, c.ssn, t.branch_code, b.branch_name, t.transaction_value
FROM txn t JOIN cust c ON t.credit_card_no = c.credit_card_no JOIN br b ON t.branch_code = b.branch_code
