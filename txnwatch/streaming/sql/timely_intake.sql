-- The intake rows that the pace rules look at: complete, at most a week late, each once.
SELECT DISTINCT intake_id, account_id, txn_date
FROM txn_intake
WHERE account_id IS NOT NULL AND received_at <= txn_date + INTERVAL 168 HOUR
