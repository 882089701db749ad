SELECT 'branch_feed' AS table_name, (SELECT count(*) FROM branch_feed) AS row_count, (SELECT count(DISTINCT branch_code) FROM branch_feed) AS distinct_keys, (SELECT count(*) FROM branch_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM branch_feed)) AS exact_repeats
UNION ALL
SELECT 'customer_feed' AS table_name, (SELECT count(*) FROM customer_feed) AS row_count, (SELECT count(DISTINCT ssn) FROM customer_feed) AS distinct_keys, (SELECT count(*) FROM customer_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed)) AS exact_repeats
UNION ALL
SELECT 'card_txn' AS table_name, (SELECT count(*) FROM card_txn) AS row_count, (SELECT count(DISTINCT transaction_id) FROM card_txn) AS distinct_keys, (SELECT count(*) FROM card_txn) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txn)) AS exact_repeats
UNION ALL
SELECT 'loan_page' AS table_name, (SELECT count(*) FROM loan_page) AS row_count, (SELECT count(DISTINCT page_url) FROM loan_page) AS distinct_keys, (SELECT count(*) FROM loan_page) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_page)) AS exact_repeats
UNION ALL
SELECT 'zip_change' AS table_name, (SELECT count(*) FROM zip_change) AS row_count, (SELECT count(DISTINCT request_id) FROM zip_change) AS distinct_keys, (SELECT count(*) FROM zip_change) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_change)) AS exact_repeats
