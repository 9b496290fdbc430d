WITH all_alerts AS (
    SELECT txn_id, rule_triggered, false AS is_new FROM alerts
    UNION ALL
    SELECT *, true FROM ({rule_hits}) ANTI JOIN alerts USING (txn_id, rule_triggered)
)
SELECT rule_triggered, account_type, count(*) AS total_alerts,
       count(*) FILTER (is_new) AS new_alerts, sum(amount)::DECIMAL(25, 2) AS total_flagged_amount
FROM all_alerts JOIN bank_transactions USING (txn_id) JOIN accounts USING (account_id)
GROUP BY ALL
