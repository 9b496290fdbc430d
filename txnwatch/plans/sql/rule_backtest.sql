WITH hits AS (
    SELECT rule_triggered, txn_id, is_flagged, count(*) OVER (PARTITION BY txn_id) AS rules_hit
    FROM ({rule_hits}) JOIN bank_transactions USING (txn_id)
),
labels AS (
    SELECT unnest([
        'High Value Single Transaction', 'Rapid Successive Transactions',
        'Out of State Transaction', 'Late Night Large Transfer', 'Round Amount Suspicious', 'Any'
    ]) AS rule_triggered
),
counts AS (
    SELECT rule_triggered, count(txn_id) AS hits, count(*) FILTER (is_flagged = 1) AS flagged_hits,
           count(*) FILTER (rules_hit = 1) AS sole_hits
    FROM labels
    LEFT JOIN (FROM hits UNION SELECT * REPLACE ('Any' AS rule_triggered) FROM hits)
        USING (rule_triggered)
    GROUP BY ALL
)
SELECT *, flagged_hits / nullif(hits, 0) AS hit_precision,
       flagged_hits / (SELECT nullif(count(*), 0) FROM bank_transactions WHERE is_flagged = 1)
           AS hit_recall
FROM counts
