SELECT deposit.txn_id, deposit.account_id, deposit.txn_date, deposit.amount,
       count(*) AS outflows, sum(outflow.amount)::DECIMAL(25, 2) AS outflow_amount
FROM bank_transactions AS deposit
JOIN bank_transactions AS outflow
    ON outflow.account_id = deposit.account_id
    AND outflow.txn_date > deposit.txn_date
    AND outflow.txn_date <= deposit.txn_date + INTERVAL 24 HOUR
WHERE lower(strip_accents(deposit.txn_type)) = 'deposit' AND deposit.amount >= 100000
    AND lower(strip_accents(outflow.txn_type)) IN ('transfer', 'withdrawal', 'atm')
    AND outflow.amount > 0
GROUP BY deposit.txn_id, deposit.account_id, deposit.txn_date, deposit.amount
HAVING sum(outflow.amount) >= 0.9 * deposit.amount
