WITH closed AS (
    SELECT account_id FROM accounts SEMI JOIN delete_requests USING (account_id)
),
dropped AS (
    SELECT txn_id, txn_id IN (SELECT txn_id FROM delete_requests) AS requested
    FROM bank_transactions
    WHERE txn_id IN (SELECT txn_id FROM delete_requests) OR account_id IN (FROM closed)
)
SELECT 'accounts' AS table_name, account_id AS row_id, 'requested' AS cause FROM closed
UNION ALL
SELECT 'bank_transactions', txn_id, if(requested, 'requested', 'cascade') FROM dropped
UNION ALL
SELECT 'alerts', alert_id, 'cascade' FROM alerts JOIN dropped USING (txn_id)
