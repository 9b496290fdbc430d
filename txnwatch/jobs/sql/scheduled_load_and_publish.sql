WITH runs AS (
    SELECT unnest([DATE '2026-01-10', DATE '2026-01-20', DATE '2026-01-31']) AS run_date
), arrivals AS (
    SELECT txn_id, account_id, txn_date, is_flagged, DATE '0001-01-01' AS arrived
    FROM bank_transactions
    UNION ALL
    SELECT DISTINCT txn_id, l.account_id, l.txn_date, l.is_flagged, received_at::DATE
    FROM ({load_transactions}) l JOIN txn_intake USING (intake_id)
    WHERE status = 'loaded'
), stored AS (
    SELECT *, account_id IN (SELECT account_id FROM accounts) AS has_account,
           is_flagged = 1 AND txn_id NOT IN (SELECT txn_id FROM alerts) AS gets_alert
    FROM runs LEFT JOIN arrivals ON arrived <= run_date
)
SELECT run_date, 'trend' AS dataset, txn_date::DATE AS day, count(*) AS total,
       sum(is_flagged)::BIGINT AS flagged
FROM stored WHERE txn_date >= run_date - 90 GROUP BY ALL
UNION ALL
SELECT run_date, 'kpi', NULL, count(*) FILTER (has_account),
       (sum(is_flagged) FILTER (has_account))::BIGINT
FROM stored GROUP BY run_date
UNION ALL
SELECT run_date, 'kpi_alerts', NULL, (SELECT count(*) FROM alerts) + count(*) FILTER (gets_alert), NULL
FROM stored GROUP BY run_date
