SELECT txn_id, account_id, txn_date, amount
FROM bank_transactions
WHERE lower(strip_accents(txn_type)) = 'transfer' AND amount >= 100000 AND hour(txn_date) < 4
