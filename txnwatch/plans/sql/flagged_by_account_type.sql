SELECT account_type, total_transactions, total_flagged AS flagged
FROM ({volume_by_account_type})
ORDER BY 2 DESC, 1
