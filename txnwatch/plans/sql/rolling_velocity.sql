SELECT txn_id, account_id, txn_date, count(*) OVER last_day AS txns_24h,
       (sum(amount) OVER last_day)::DECIMAL(25, 2) AS amount_24h
FROM bank_transactions
WINDOW last_day AS (
    PARTITION BY account_id ORDER BY epoch_us(txn_date)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
QUALIFY txns_24h > 10
