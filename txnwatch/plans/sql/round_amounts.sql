SELECT txn_id, account_id, txn_date, amount
FROM bank_transactions
WHERE amount > 0 AND amount % 1000 = 0
