WITH cells AS (
    SELECT 'account_intake' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM account_intake)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'txn_intake', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM txn_intake)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'alert_intake', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM alert_intake)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
checked AS (
    SELECT table_name, column_name,
           CASE
               WHEN cell IS NULL
                   THEN if(column_name IN ('merchant', 'is_flagged'), NULL, 'not_null')
               WHEN column_name = 'intake_id'
                   AND row_number() OVER (PARTITION BY table_name, column_name, cell) > 1
                   THEN 'primary_key'
               WHEN length(cell) > CASE
                   WHEN column_name IN ('account_type', 'txn_type') THEN 50
                   WHEN column_name = 'merchant' THEN 150
                   WHEN column_name = 'rule_triggered' THEN 255
                   ELSE 100
               END THEN 'length'
               WHEN column_name IN ('balance', 'amount')
                   AND abs(try_cast(cell AS DECIMAL(20, 2))) >= 10000000000000
                   THEN 'decimal_range'
               WHEN column_name = 'account_id'
                   AND cell NOT IN (SELECT account_id::VARCHAR FROM accounts)
                   OR column_name = 'txn_id'
                   AND cell NOT IN (SELECT txn_id::VARCHAR FROM bank_transactions)
                   THEN 'foreign_key'
           END AS constraint_name
    FROM cells
)
SELECT *, count(*) AS violations FROM checked WHERE constraint_name IS NOT NULL GROUP BY ALL
