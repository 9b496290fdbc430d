SELECT txn_id, account_id, amount, account_mean, account_stddev,
       (amount - account_mean) / account_stddev AS z_score
FROM bank_transactions JOIN ({account_thresholds}) USING (account_id)
WHERE amount > threshold AND account_stddev > 0
