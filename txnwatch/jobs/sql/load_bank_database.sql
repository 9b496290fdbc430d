WITH new_accounts AS ({load_accounts}),
new_txns AS (
    SELECT DISTINCT intake_id, txn_intake.is_flagged,
           status = 'loaded' OR status = 'unknown_account' AND txn_intake.account_id IN (
               SELECT account_id FROM new_accounts WHERE status = 'loaded'
           ) AS loaded
    FROM ({load_transactions}) JOIN txn_intake USING (intake_id)
),
counts AS (
    SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts) AS rows_before,
           count(account_id) AS rows_added, count(*) - count(account_id) AS rows_refused,
           NULL::BIGINT AS flagged_rows
    FROM new_accounts
    UNION ALL
    SELECT 'bank_transactions', (SELECT count(*) FROM bank_transactions),
           count(*) FILTER (loaded), count(*) FILTER (NOT loaded),
           count(*) FILTER (loaded AND is_flagged = 1)
               + (SELECT count(*) FROM bank_transactions WHERE is_flagged = 1)
    FROM new_txns
    UNION ALL
    SELECT 'alerts', (SELECT count(*) FROM alerts),
           count(*) + (SELECT count(*) FROM new_txns WHERE loaded AND is_flagged = 1), 0, NULL
    FROM bank_transactions ANTI JOIN alerts USING (txn_id)
    WHERE is_flagged = 1
)
SELECT table_name, rows_before, rows_added, rows_refused, rows_before + rows_added AS rows_after,
       flagged_rows,
       ((flagged_rows * 2000 + rows_after) // nullif(2 * rows_after, 0) * 0.1)::DECIMAL(4, 1)
           AS flagged_pct
FROM counts
