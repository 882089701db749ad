SELECT transaction_id, credit_card_no, cust_ssn, branch_code, transaction_type, transaction_value, year, month, day, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, cust_ssn NULLS FIRST,
        branch_code NULLS FIRST, transaction_type NULLS FIRST, transaction_value NULLS FIRST, year NULLS FIRST, month NULLS FIRST,
        day NULLS FIRST) AS rn FROM card_txn)
WHERE rn = 1
