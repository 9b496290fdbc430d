WITH checked_accounts AS (
    SELECT row_id, account_id AS old_id, NULL::BIGINT AS parent_id,
           CASE WHEN (account_id IS NOT NULL AND opened_date IS NOT NULL
                      AND abs(balance) < 10000000000000 AND length(customer_name) <= 100
                      AND length(account_type) <= 50 AND length(branch) <= 100
                      AND length(city) <= 100) IS NOT TRUE THEN 'invalid' END AS fault
    FROM legacy_accounts
), new_accounts AS (
    SELECT old_id, min(row_id) AS row_id, row_number() OVER (ORDER BY old_id)
               + (SELECT coalesce(max(account_id), 0) FROM accounts) AS new_id
    FROM checked_accounts WHERE fault IS NULL GROUP BY old_id
), checked_transactions AS (
    SELECT t.row_id, txn_id AS old_id, new_id AS parent_id,
           CASE WHEN (txn_id IS NOT NULL AND account_id IS NOT NULL AND txn_date IS NOT NULL
                      AND abs(amount) < 10000000000000 AND length(txn_type) <= 50
                      AND length(coalesce(merchant, '')) <= 150
                      AND length(city) <= 100) IS NOT TRUE THEN 'invalid'
                WHEN new_id IS NULL THEN 'orphan' END AS fault
    FROM legacy_transactions t LEFT JOIN new_accounts a ON a.old_id = t.account_id
), new_transactions AS (
    SELECT old_id, min(row_id) AS row_id, row_number() OVER (ORDER BY old_id)
               + (SELECT coalesce(max(txn_id), 0) FROM bank_transactions) AS new_id
    FROM checked_transactions WHERE fault IS NULL GROUP BY old_id
), checked_alerts AS (
    SELECT a.row_id, alert_id AS old_id, new_id AS parent_id,
           CASE WHEN (alert_id IS NOT NULL AND txn_id IS NOT NULL AND flagged_at IS NOT NULL
                      AND length(rule_triggered) <= 255) IS NOT TRUE THEN 'invalid'
                WHEN new_id IS NULL THEN 'orphan' END AS fault
    FROM legacy_alerts a LEFT JOIN new_transactions t ON t.old_id = a.txn_id
), new_alerts AS (
    SELECT old_id, min(row_id) AS row_id, row_number() OVER (ORDER BY old_id)
               + (SELECT coalesce(max(alert_id), 0) FROM alerts) AS new_id
    FROM checked_alerts WHERE fault IS NULL GROUP BY old_id
), decided AS (
    SELECT 'legacy_accounts' AS table_name, row_id, fault, new_id, parent_id
    FROM checked_accounts LEFT JOIN new_accounts USING (row_id)
    UNION ALL
    SELECT 'legacy_transactions', row_id, fault, new_id, parent_id
    FROM checked_transactions LEFT JOIN new_transactions USING (row_id)
    UNION ALL
    SELECT 'legacy_alerts', row_id, fault, new_id, parent_id
    FROM checked_alerts LEFT JOIN new_alerts USING (row_id)
)
SELECT table_name, row_id, coalesce(fault, if(new_id IS NULL, 'duplicate', 'imported')) AS status,
       new_id, if(new_id IS NULL, NULL, parent_id) AS new_parent_id
FROM decided
