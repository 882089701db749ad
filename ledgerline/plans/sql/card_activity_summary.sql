WITH txn AS (
    SELECT transaction_id, credit_card_no, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day, CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0') AS timeid, CAST(try_strptime(CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0'), '%Y%m%d') AS DATE) AS transaction_date, received_at
    FROM (SELECT transaction_id, received_at, credit_card_no, transaction_value, year, month, day, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, transaction_value NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
)
SELECT credit_card_no, count(*) AS transaction_count, CAST(sum(transaction_value) AS DECIMAL(28,2)) AS total_value,
       CAST(sum(transaction_value) AS DOUBLE) / count(transaction_value) AS avg_value, min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM txn GROUP BY 1
