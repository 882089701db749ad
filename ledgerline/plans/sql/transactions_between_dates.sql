WITH txn AS (
    SELECT transaction_id, credit_card_no, branch_code, transaction_type, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day, CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0') AS timeid, CAST(try_strptime(CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0'), '%Y%m%d') AS DATE) AS transaction_date, received_at
    FROM (SELECT transaction_id, received_at, credit_card_no, branch_code, transaction_type, transaction_value, year, month, day, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, branch_code NULLS FIRST, transaction_type NULLS FIRST, transaction_value NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST) AS rn FROM card_txn)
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
SELECT t.credit_card_no, t.transaction_type, t.transaction_value, b.branch_name, t.transaction_id
FROM txn t JOIN cust c ON t.credit_card_no = c.credit_card_no JOIN br b ON t.branch_code = b.branch_code
WHERE t.credit_card_no = '4000308841000128' AND t.timeid BETWEEN '20210301' AND '20210630'
ORDER BY t.year, t.month, t.day DESC, t.transaction_id
