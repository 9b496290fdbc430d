SELECT account_id, customer_name, txn_day, daily_count AS txns_that_day
FROM ({high_frequency_days_all}) JOIN accounts USING (account_id)
ORDER BY daily_count DESC, account_id, txn_day
LIMIT 20
