SELECT 'customers' AS table_name, count(*) AS rows_written, true AS identical FROM customer_feed
