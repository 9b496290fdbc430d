WITH declared AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal
    FROM (VALUES
        ('accounts', ['account_id', 'customer_name', 'account_type', 'branch', 'city',
                      'opened_date', 'balance']),
        ('bank_transactions', ['txn_id', 'account_id', 'txn_date', 'amount', 'txn_type',
                               'merchant', 'city', 'is_flagged']),
        ('alerts', ['alert_id', 'txn_id', 'rule_triggered', 'flagged_at'])
    ) AS layouts (table_name, names)
),
cells AS (
    SELECT 'accounts' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL AS "\0" FROM accounts) ON COLUMNS(*))
    UNION ALL
    SELECT 'bank_transactions', *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL AS "\0" FROM bank_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'alerts', *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL AS "\0" FROM alerts) ON COLUMNS(*))
)
SELECT table_name, column_name, ordinal::INTEGER AS ordinal,
       column_name NOT IN ('merchant', 'is_flagged') AS is_required,
       count(is_null) AS row_count, count(*) FILTER (is_null) AS null_count
FROM declared
LEFT JOIN cells AS stored (table_name, column_name, is_null) USING (table_name, column_name)
GROUP BY ALL
