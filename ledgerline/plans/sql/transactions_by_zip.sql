WITH txn AS (
    SELECT transaction_id, credit_card_no, CAST(transaction_value AS DECIMAL(18,2)) AS transaction_value, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day, CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0') AS timeid, CAST(try_strptime(CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0'), '%Y%m%d') AS DATE) AS transaction_date, received_at
    FROM (SELECT transaction_id, received_at, credit_card_no, transaction_value, year, month, day, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, credit_card_no NULLS FIRST, transaction_value NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST) AS rn FROM card_txn)
    WHERE rn = 1
), cust AS (
    SELECT ssn, credit_card_no, cust_zip
    FROM (SELECT ssn, credit_card_no, cust_zip, last_updated, row_number() OVER (PARTITION BY ssn ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC, credit_card_no NULLS FIRST, cust_zip NULLS FIRST, last_updated NULLS FIRST) AS rn FROM customer_feed)
    WHERE rn = 1
)
SELECT t.transaction_value, CASE WHEN length(trim(c.cust_zip)) < 5 THEN lpad(trim(c.cust_zip), 5, '0') ELSE trim(c.cust_zip) END AS cust_zip, t.month, t.year, t.day, t.transaction_id
FROM txn t JOIN cust c ON t.credit_card_no = c.credit_card_no
WHERE CASE WHEN length(trim(c.cust_zip)) < 5 THEN lpad(trim(c.cust_zip), 5, '0') ELSE trim(c.cust_zip) END = '01068' AND t.year = 2021 AND t.month = 12
ORDER BY t.day DESC, t.transaction_id
