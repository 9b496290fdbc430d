SELECT grouping(account_type, txn_type, txn_month)::INTEGER AS rolled_up,
       account_type, txn_type, txn_month, count(*) AS txns,
       sum(amount)::DECIMAL(25, 2) AS total_amount, count(*) FILTER (is_flagged = 1) AS flagged,
       count(DISTINCT account_id) AS active_accounts
FROM (SELECT *, date_trunc('month', txn_date)::DATE AS txn_month FROM bank_transactions)
JOIN accounts USING (account_id)
GROUP BY CUBE (account_type, txn_type, txn_month)
HAVING count(*) > 0
