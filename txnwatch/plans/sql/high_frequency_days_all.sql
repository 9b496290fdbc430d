SELECT account_id, txn_date::DATE AS txn_day, count(*) AS daily_count
FROM bank_transactions
GROUP BY ALL
HAVING count(*) > 10
