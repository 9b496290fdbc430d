WITH outlines AS (
    SELECT 'volume' AS report, account_type, total_transactions AS figure
    FROM ({volume_by_account_type})
    UNION ALL BY NAME
    SELECT 'high_frequency' AS report, account_id, txn_day, txns_that_day AS figure
    FROM ({high_frequency_accounts})
    UNION ALL BY NAME
    SELECT 'outliers' AS report, txn_id, amount AS figure FROM ({amount_outliers})
    UNION ALL BY NAME
    SELECT 'rapid' AS report, txn_id, mins_since_last AS figure FROM ({rapid_transactions})
    UNION ALL BY NAME
    SELECT 'city_mismatch' AS report, txn_id, amount AS figure FROM ({city_mismatches})
    UNION ALL BY NAME
    SELECT 'alerts' AS report, rule_triggered, account_type, total_alerts AS figure
    FROM ({alert_summary})
)
SELECT report,
       (row_number() OVER (
           PARTITION BY report
           ORDER BY if(report = 'rapid', figure, -figure),
               rule_triggered, account_type, account_id, txn_day, txn_id
       ))::INTEGER AS row_no,
       rule_triggered, account_type, account_id, txn_day, txn_id, figure::DECIMAL(25, 2) AS figure
FROM outlines
