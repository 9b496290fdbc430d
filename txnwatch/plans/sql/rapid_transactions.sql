SELECT * EXCLUDE (prev_txn_id)
FROM ({rapid_transactions_all})
ORDER BY mins_since_last, txn_id
LIMIT 20
