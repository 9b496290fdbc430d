WITH windows AS (
    SELECT merchant_key, amount,
           time_bucket(INTERVAL 6 HOUR, txn_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ({merchant_visits})
    WHERE flag
)
SELECT merchant_key, window_start, count(*) AS flagged,
       sum(amount)::DECIMAL(25, 2) AS flagged_amount
FROM windows
GROUP BY ALL
HAVING count(*) >= 3
