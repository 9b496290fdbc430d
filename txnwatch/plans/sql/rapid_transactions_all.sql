SELECT account_id, txn_id, txn_date, prev_txn_id, prev_txn_date, pause // 60 AS mins_since_last
FROM ({with_previous})
WHERE pause < 360
