WITH compared AS (
    SELECT txn_id, is_flagged, count(alert_id) AS alert_count,
           CASE
               WHEN account_id IS NULL THEN 'missing_transaction'
               WHEN is_flagged IS DISTINCT FROM 1 AND alert_count > 0 THEN 'alert_without_flag'
               WHEN is_flagged = 1 AND alert_count = 0 THEN 'flag_without_alert'
               WHEN alert_count > 1 THEN 'several_alerts'
           END AS issue
    FROM bank_transactions FULL JOIN alerts USING (txn_id)
    GROUP BY txn_id, is_flagged, account_id
)
SELECT * FROM compared WHERE issue IS NOT NULL
