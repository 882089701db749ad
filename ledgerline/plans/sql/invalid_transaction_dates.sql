WITH txn AS (
    SELECT transaction_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day, CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0') AS timeid, CAST(try_strptime(CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0'), '%Y%m%d') AS DATE) AS transaction_date, received_at
    FROM (SELECT transaction_id, received_at, year, month, day, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
)
SELECT transaction_id, year, month, day,
       CASE WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'missing_part' ELSE 'impossible_date' END AS reason
FROM txn WHERE year IS NULL OR month IS NULL OR day IS NULL OR transaction_date IS NULL
