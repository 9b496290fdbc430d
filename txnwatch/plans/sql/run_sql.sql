SELECT branch, txn_type, count(*) AS txns, sum(amount)::DECIMAL(25, 2) AS total_amount,
       count(*) FILTER (txn_id IN (SELECT txn_id FROM alerts)) AS alerted_txns
FROM bank_transactions JOIN accounts USING (account_id)
WHERE txn_date >= TIMESTAMP '2025-07-01' AND amount >= 5000
GROUP BY branch, txn_type
