WITH daily AS (
    SELECT account_type, txn_date::DATE AS day, count(*) AS flagged
    FROM bank_transactions JOIN accounts USING (account_id)
    WHERE is_flagged = 1
    GROUP BY ALL
),
judged AS (
    SELECT *, day - unnest(range(1, 29))::INTEGER AS baseline_day
    FROM daily
    WHERE flagged >= 3 AND day >= (SELECT min(txn_date)::DATE + 28 FROM bank_transactions)
),
baselines AS (
    SELECT judged.account_type, judged.day, judged.flagged, coalesce(daily.flagged, 0) AS n
    FROM judged
    LEFT JOIN daily ON daily.account_type = judged.account_type AND daily.day = baseline_day
)
SELECT account_type, day, flagged, avg(n) AS baseline_mean,
       round(avg(n) + 3 * stddev_pop(n), 6) AS threshold
FROM baselines
GROUP BY account_type, day, flagged
HAVING flagged > threshold
