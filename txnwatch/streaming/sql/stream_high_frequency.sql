SELECT account_id, txn_date::DATE AS txn_day, count(*) AS txns_that_day,
       list(txn_date ORDER BY txn_date)[11] AS crossed_at
FROM ({timely_intake})
GROUP BY account_id, txn_day
HAVING count(*) > 10
