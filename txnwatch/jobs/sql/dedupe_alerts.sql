SELECT *, count(*) OVER repeats AS copies
FROM alerts
WINDOW repeats AS (PARTITION BY txn_id, rule_triggered)
QUALIFY row_number() OVER (repeats ORDER BY flagged_at, alert_id) = 1
