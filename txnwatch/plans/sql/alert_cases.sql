WITH placed AS (
    SELECT *, flagged_at >= lag(flagged_at) OVER raised + INTERVAL 24 HOUR AS opens_case
    FROM alerts JOIN bank_transactions USING (txn_id)
    WINDOW raised AS (PARTITION BY account_id ORDER BY flagged_at, alert_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens_case) OVER so_far AS case_number
    FROM placed
    WINDOW so_far AS (PARTITION BY account_id ORDER BY flagged_at, alert_id)
)
SELECT first(alert_id ORDER BY flagged_at, alert_id) AS first_alert_id, account_id,
       min(flagged_at) AS opened_at, max(flagged_at) AS last_alert_at, count(*) AS total_alerts,
       sum(amount)::DECIMAL(25, 2) AS total_flagged_amount
FROM numbered
GROUP BY account_id, case_number
