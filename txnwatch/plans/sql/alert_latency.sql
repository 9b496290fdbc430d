WITH delays AS (
    SELECT rule_triggered, date_sub('second', txn_date, flagged_at) AS delay
    FROM alerts JOIN bank_transactions USING (txn_id)
)
SELECT rule_triggered, count(*) AS alert_count,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 300) AS overdue,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds,
       max(delay) AS max_seconds
FROM delays
GROUP BY rule_triggered
