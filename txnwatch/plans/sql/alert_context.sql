WITH placed AS (
    FROM alerts JOIN bank_transactions USING (txn_id)
),
around AS (
    SELECT alert.alert_id, alert.txn_id, alert.account_id, alert.flagged_at, other.amount,
           other.txn_date < alert.txn_date AS is_before, other.txn_date > alert.txn_date AS is_after
    FROM placed AS alert
    JOIN bank_transactions AS other
        ON other.account_id = alert.account_id
        AND other.txn_date >= alert.txn_date - INTERVAL 24 HOUR
        AND other.txn_date <= alert.txn_date + INTERVAL 24 HOUR
)
SELECT alert_id, txn_id, account_id,
       count(*) FILTER (is_before) AS txns_before,
       coalesce(sum(amount) FILTER (is_before), 0)::DECIMAL(25, 2) AS amount_before,
       count(*) FILTER (is_after) AS txns_after,
       coalesce(sum(amount) FILTER (is_after), 0)::DECIMAL(25, 2) AS amount_after,
       (
           SELECT count(*)
           FROM placed
           WHERE placed.account_id = around.account_id
               AND placed.flagged_at < around.flagged_at
               AND placed.flagged_at >= around.flagged_at - INTERVAL 720 HOUR
       ) AS prior_alerts
FROM around
GROUP BY alert_id, txn_id, account_id, flagged_at
