SELECT txn_id, account_id, customer_name, home.city AS account_city, txn.city AS txn_city,
       amount, txn_date, is_flagged
FROM bank_transactions AS txn JOIN accounts AS home USING (account_id)
WHERE lower(strip_accents(txn.city)) <> lower(strip_accents(home.city))
