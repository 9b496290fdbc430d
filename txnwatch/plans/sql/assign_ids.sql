SELECT txn_id, row_number() OVER (ORDER BY txn_date, txn_id) AS new_txn_id FROM bank_transactions
