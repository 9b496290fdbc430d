SELECT account_id, txn_date::DATE AS txn_day, count(*) AS pieces,
       sum(amount)::DECIMAL(25, 2) AS total_amount, max(amount) AS largest_amount
FROM bank_transactions
WHERE lower(strip_accents(txn_type)) = 'transfer' AND amount > 0 AND amount < 100000
GROUP BY ALL
HAVING count(*) >= 3 AND sum(amount) >= 100000
