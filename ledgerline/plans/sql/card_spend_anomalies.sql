WITH txn AS (
    SELECT credit_card_no, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value,
           CAST(try_strptime(CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0'), '%Y%m%d') AS DATE) AS transaction_date
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, transaction_value NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
),
daily AS (
    SELECT credit_card_no, transaction_date, CAST(sum(transaction_value) AS DECIMAL(28,2)) AS spend
    FROM txn WHERE transaction_value > 0 AND transaction_date IS NOT NULL GROUP BY 1, 2
),
past AS (
    SELECT *, list_sort(list(CAST(100 * spend AS HUGEINT)) OVER (PARTITION BY credit_card_no ORDER BY transaction_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS cents
    FROM daily
),
median AS (
    SELECT *, len(cents) AS history_days, cents[(len(cents) + 1) // 2] + cents[len(cents) // 2 + 1] AS twice
    FROM past WHERE len(cents) > 0
)
SELECT credit_card_no, transaction_date, spend, CAST(CAST(twice AS DECIMAL(28,0)) * CAST(0.005 AS DECIMAL(4,3)) AS DECIMAL(29,3)) AS trailing_median, history_days
FROM median WHERE 200 * spend > 10 * twice
