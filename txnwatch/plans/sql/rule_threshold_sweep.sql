WITH trials AS (
    SELECT 'high_value' AS rule_name, unnest([2, 3, 4, 5]) AS setting
    UNION ALL SELECT 'rapid', unnest([1, 5, 10, 30])
    UNION ALL SELECT 'late_night', unnest([25000, 50000, 100000, 200000])
    UNION ALL SELECT 'round_amount', unnest([100, 1000, 5000, 10000])
),
txns AS (
    FROM ({with_previous}) JOIN ({account_thresholds}) USING (account_id)
)
SELECT rule_name, setting, count(txn_id) AS hits, count(DISTINCT account_id) AS hit_accounts,
       count(*) FILTER (is_flagged = 1) AS flagged_hits
FROM trials
LEFT JOIN txns ON CASE rule_name
    WHEN 'high_value'
        THEN account_stddev > 0 AND amount > round(account_mean + setting * account_stddev, 6)
    WHEN 'rapid' THEN pause // 60 <= setting
    WHEN 'late_night'
        THEN lower(strip_accents(txn_type)) = 'transfer' AND hour(txn_date) < 4
            AND amount >= setting
    ELSE amount > 0 AND amount % setting = 0
END
GROUP BY ALL
