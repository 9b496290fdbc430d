WITH RECURSIVE links AS MATERIALIZED ({account_links}),
reached (account_id, hops, source_account_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, account_id
    FROM bank_transactions JOIN alerts USING (txn_id)
    WHERE flagged_at >= TIMESTAMP '2025-12-01'
    UNION ALL
    SELECT linked_id, min(hops) + 1, min(source_account_id)
    FROM reached JOIN links USING (account_id)
    WHERE linked_id NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY linked_id
)
SELECT * FROM reached
