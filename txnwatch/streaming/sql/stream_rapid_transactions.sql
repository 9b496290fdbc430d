SELECT intake_id, account_id, txn_date
FROM ({timely_intake})
QUALIFY lag(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date, intake_id)
    > txn_date - INTERVAL 360 SECOND
