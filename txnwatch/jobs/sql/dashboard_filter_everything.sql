WITH txns AS (
    SELECT *, txn_date::DATE AS day
    FROM bank_transactions JOIN accounts USING (account_id)
    WHERE lower(strip_accents(account_type)) = 'checking'
),
alerted AS (
    FROM alerts JOIN txns USING (txn_id)
),
outlines AS (
    SELECT 'kpi' AS dataset, count(*) AS total, sum(is_flagged) AS flagged FROM txns
    UNION ALL BY NAME
    SELECT 'trend' AS dataset, day, count(*) AS total, sum(is_flagged) AS flagged
    FROM txns
    WHERE day >= DATE '2025-10-02'
    GROUP BY day
    UNION ALL BY NAME
    SELECT 'by_type' AS dataset, account_type, count(*) AS total, sum(is_flagged) AS flagged
    FROM txns
    GROUP BY account_type
    UNION ALL BY NAME
    (
        SELECT 'high_frequency' AS dataset, account_id, day, count(*) AS total,
               sum(is_flagged) AS flagged
        FROM txns
        GROUP BY account_id, day
        HAVING total > 10
        ORDER BY total DESC, account_id, day
        LIMIT 15
    )
    UNION ALL BY NAME
    SELECT 'kpi_alerts' AS dataset, count(*) AS total FROM alerted
    UNION ALL BY NAME
    SELECT 'by_rule' AS dataset, rule_triggered, count(*) AS total
    FROM alerted
    GROUP BY rule_triggered
    UNION ALL BY NAME
    (
        SELECT 'recent' AS dataset, alert_id
        FROM alerted
        ORDER BY txn_date DESC, txn_id, alert_id
        LIMIT 10
    )
)
SELECT dataset, account_type, rule_triggered, account_id, day, alert_id, total,
       flagged::BIGINT AS flagged
FROM outlines
