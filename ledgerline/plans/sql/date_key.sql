SELECT transaction_id, CAST(year AS VARCHAR) || lpad(CAST(month AS VARCHAR), 2, '0') || lpad(CAST(day AS VARCHAR), 2, '0') AS timeid FROM card_txn
