SELECT txn_id, lag(txn_id) OVER same_charge AS prev_txn_id, account_id, merchant_key, amount,
       date_sub('second', lag(txn_date) OVER same_charge, txn_date) AS seconds_apart
FROM ({merchant_visits})
WHERE amount > 0
WINDOW same_charge AS (PARTITION BY account_id, merchant_key, amount ORDER BY txn_date, txn_id)
QUALIFY seconds_apart < 360
