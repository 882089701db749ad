SELECT transaction_id, CAST(try_strptime(CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0'), '%Y%m%d') AS DATE) AS transaction_date FROM card_txn
