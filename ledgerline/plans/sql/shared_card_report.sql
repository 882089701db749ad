WITH cust AS (
    SELECT ssn, credit_card_no
    FROM (SELECT ssn, credit_card_no, last_updated, row_number() OVER (PARTITION BY ssn ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC, credit_card_no NULLS FIRST, last_updated NULLS FIRST) AS rn FROM customer_feed)
    WHERE rn = 1
), s AS (
    SELECT credit_card_no, count(DISTINCT ssn) AS holders FROM cust GROUP BY 1 HAVING count(DISTINCT ssn) >= 2
)
SELECT s.credit_card_no, s.holders,
       (SELECT count(DISTINCT transaction_id) FROM card_txn t WHERE t.credit_card_no = s.credit_card_no) AS transactions
FROM s
