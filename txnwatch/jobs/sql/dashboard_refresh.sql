WITH txns AS (
    FROM bank_transactions JOIN accounts USING (account_id)
),
outlines AS (
    SELECT 'kpi' AS dataset, count(*) AS total, sum(is_flagged)::BIGINT AS flagged
    FROM txns
    WHERE lower(strip_accents(account_type)) = 'savings'
    UNION ALL BY NAME
    SELECT 'trend' AS dataset, * FROM ({daily_trend_filtered})
    UNION ALL BY NAME
    SELECT 'by_type' AS dataset, account_type, total_transactions AS total, flagged
    FROM ({flagged_by_account_type})
    UNION ALL BY NAME
    SELECT 'high_frequency' AS dataset, account_id, txn_day AS day, txns_that_day AS total,
           flagged_count AS flagged
    FROM ({high_frequency_detail})
    UNION ALL BY NAME
    SELECT 'by_rule' AS dataset, * FROM ({alerts_by_rule})
    UNION ALL BY NAME
    SELECT 'types' AS dataset, * FROM ({account_types})
    UNION ALL BY NAME
    (
        SELECT 'recent' AS dataset, alert_id
        FROM alerts JOIN txns USING (txn_id)
        ORDER BY txn_date DESC, txn_id, alert_id
        LIMIT 10
    )
)
SELECT dataset, account_type, rule_triggered, account_id, day, alert_id, total, flagged
FROM outlines
