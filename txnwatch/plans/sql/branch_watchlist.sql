SELECT branch,
       (row_number() OVER (PARTITION BY branch ORDER BY sum(amount) DESC, account_id))::INTEGER
           AS branch_rank,
       account_id, customer_name, count(*) AS alerted_txns,
       sum(amount)::DECIMAL(25, 2) AS alerted_amount
FROM bank_transactions JOIN accounts USING (account_id)
WHERE txn_id IN (SELECT txn_id FROM alerts)
GROUP BY branch, account_id, customer_name
QUALIFY branch_rank <= 3
