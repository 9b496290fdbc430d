SELECT txn.txn_id, alert_id, account_id, date_sub('second', txn_date, flagged_at) AS delay_seconds
FROM bank_transactions AS txn
LEFT JOIN alerts
    ON alerts.txn_id = txn.txn_id
    AND flagged_at BETWEEN txn_date + INTERVAL 1 SECOND AND txn_date + INTERVAL 300 SECOND
WHERE is_flagged = 1
