WITH v AS (
    SELECT transaction_id, count(*) AS versions FROM (
        SELECT DISTINCT transaction_id, credit_card_no, cust_ssn, branch_code, transaction_type, transaction_value, year, month, day FROM card_txn)
    GROUP BY 1
)
SELECT c.transaction_id, count(*) AS deliveries, any_value(v.versions) AS versions,
       min(c.received_at) AS first_received_at, max(c.received_at) AS last_received_at
FROM card_txn c JOIN v USING (transaction_id)
GROUP BY 1 HAVING count(*) > 1
