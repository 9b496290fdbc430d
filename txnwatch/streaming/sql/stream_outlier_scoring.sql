SELECT DISTINCT intake_id, account_id, amount, history_txns, threshold
FROM txn_intake JOIN ({account_thresholds}) USING (account_id)
WHERE amount > threshold
