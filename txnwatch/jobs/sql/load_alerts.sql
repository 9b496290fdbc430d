WITH checked AS (
    SELECT DISTINCT *,
           CASE
               WHEN txn_id IS NULL OR rule_triggered IS NULL OR flagged_at IS NULL
                   THEN 'missing_value'
               WHEN length(rule_triggered) > 255 THEN 'too_long'
               WHEN txn_id NOT IN (SELECT txn_id FROM bank_transactions) THEN 'unknown_transaction'
               ELSE 'loaded'
           END AS status
    FROM alert_intake
)
SELECT intake_id, status,
       (SELECT coalesce(max(alert_id), 0) FROM alerts) + row_number() OVER (ORDER BY intake_id)
           AS alert_id,
       txn_id, rule_triggered,
       date_trunc('second', flagged_at + INTERVAL 500 MILLISECOND) AS flagged_at
FROM checked
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT intake_id, status FROM checked WHERE status <> 'loaded'
