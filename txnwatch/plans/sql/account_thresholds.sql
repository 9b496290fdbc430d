-- Each account's amount statistics and high-value threshold.
SELECT *, round(account_mean + 3 * account_stddev, 6) AS threshold
FROM (
    SELECT account_id, count(*) AS history_txns, sum(amount) AS history_amount,
           avg(amount) AS account_mean, stddev_pop(amount) AS account_stddev
    FROM bank_transactions
    GROUP BY ALL
)
