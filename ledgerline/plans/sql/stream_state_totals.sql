WITH txn AS (
    SELECT transaction_id, credit_card_no, cust_ssn, branch_code, transaction_type, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day, CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0') AS timeid, CAST(try_strptime(CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0'), '%Y%m%d') AS DATE) AS transaction_date, received_at
    FROM (SELECT transaction_id, received_at, credit_card_no, cust_ssn, branch_code, transaction_type, transaction_value, year, month, day, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, cust_ssn NULLS FIRST, branch_code NULLS FIRST, transaction_type NULLS FIRST, transaction_value NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
), br AS (
    SELECT branch_code, branch_state
    FROM (SELECT branch_code, branch_state, last_updated, row_number() OVER (PARTITION BY branch_code ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC, branch_state NULLS FIRST, last_updated NULLS FIRST) AS rn FROM branch_feed)
    WHERE rn = 1
)
SELECT upper(b.branch_state) AS branch_state, count(*) AS transaction_count, CAST(sum(t.transaction_value) AS DECIMAL(28,2)) AS total_value
FROM txn t JOIN br b ON t.branch_code = b.branch_code
WHERE b.branch_state IS NOT NULL GROUP BY 1
