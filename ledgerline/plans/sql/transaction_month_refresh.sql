WITH first AS (
  SELECT year, month, bool_or(received_at < TIMESTAMP '2022-12-01') OVER (PARTITION BY transaction_id) AS stored,
         row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, cust_ssn NULLS FIRST,
             branch_code NULLS FIRST, transaction_type NULLS FIRST, transaction_value NULLS FIRST, year NULLS FIRST,
             month NULLS FIRST, day NULLS FIRST) AS n
  FROM card_txn
)
SELECT year::INT AS year, month::INT AS month, count(*) FILTER (WHERE stored) AS rows_before, count(*) AS rows_after,
       bool_or(NOT stored) AS rewritten
FROM first WHERE n = 1 GROUP BY 1, 2
