WITH hits AS (
    SELECT txn_id, list(rule_triggered ORDER BY rule_triggered) AS labels
    FROM ({rule_hits})
    GROUP BY ALL
)
SELECT alert_id, txn_id, rule_triggered, coalesce(labels, []) AS rules_hit,
       CASE
           WHEN rule_triggered NOT IN (
               'High Value Single Transaction', 'Rapid Successive Transactions',
               'Out of State Transaction', 'Late Night Large Transfer', 'Round Amount Suspicious'
           ) THEN 'not_checkable'
           WHEN list_contains(labels, rule_triggered) THEN 'confirmed'
           WHEN labels IS NOT NULL THEN 'other_rule'
           ELSE 'no_rule'
       END AS verdict
FROM alerts JOIN bank_transactions USING (txn_id) LEFT JOIN hits USING (txn_id)
