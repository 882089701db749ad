WITH txn AS (
    SELECT transaction_id, credit_card_no, cust_ssn, branch_code, transaction_type, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day, CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0') AS timeid, CAST(try_strptime(CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0'), '%Y%m%d') AS DATE) AS transaction_date, received_at
    FROM (SELECT transaction_id, received_at, credit_card_no, cust_ssn, branch_code, transaction_type, transaction_value, year, month, day, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, branch_code NULLS FIRST, transaction_value NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
), marked AS (
    SELECT transaction_date, branch_code, transaction_value, coalesce(epoch_us(received_at) >= (date_diff('day', DATE '1970-01-01', transaction_date) + 4) * 86400000000, true) AS late
    FROM txn WHERE transaction_date IS NOT NULL AND branch_code IS NOT NULL
)
SELECT transaction_date, branch_code,
       count(*) FILTER (NOT late) AS closed_count, CAST(sum(transaction_value) FILTER (NOT late) AS DECIMAL(28,2)) AS closed_value,
       count(*) FILTER (late) AS late_count, CAST(sum(transaction_value) FILTER (late) AS DECIMAL(28,2)) AS late_value,
       count(*) AS corrected_count, CAST(sum(transaction_value) AS DECIMAL(28,2)) AS corrected_value
FROM marked GROUP BY 1, 2
