SELECT txn_id, account_id, txn_date, amount,
       count(*) OVER earlier AS prior_txns, avg(amount) OVER earlier AS prior_mean,
       round(avg(amount) OVER earlier + 3 * stddev_pop(amount) OVER earlier, 6) AS threshold
FROM bank_transactions
WINDOW earlier AS (
    PARTITION BY account_id ORDER BY epoch_us(txn_date)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY prior_txns >= 10 AND amount > threshold AND amount > min(amount) OVER earlier
