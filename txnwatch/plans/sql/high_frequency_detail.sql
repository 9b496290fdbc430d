SELECT account_id, customer_name, account_type, txn_date::DATE AS txn_day,
       count(*) AS txns_that_day, sum(is_flagged)::BIGINT AS flagged_count
FROM bank_transactions JOIN accounts USING (account_id)
GROUP BY ALL
HAVING count(*) > 10
ORDER BY count(*) DESC, account_id, txn_day
LIMIT 15
