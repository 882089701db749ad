WITH first AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, cust_ssn NULLS FIRST,
        branch_code NULLS FIRST, transaction_type NULLS FIRST, transaction_value NULLS FIRST) AS n FROM card_txn)
  WHERE n = 1
), placed AS (
  SELECT credit_card_no, transaction_value,
         time_bucket(INTERVAL 10 MINUTE, received_at::TIMESTAMP) - back * INTERVAL 10 MINUTE AS window_start
  FROM first, range(6) AS r(back)
)
SELECT credit_card_no, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS transaction_count,
       CAST(sum(CAST(transaction_value AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_value
FROM placed GROUP BY ALL HAVING count(*) >= 5
