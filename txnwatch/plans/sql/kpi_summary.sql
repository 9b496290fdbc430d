WITH choices AS (
    SELECT 'All' AS choice UNION SELECT account_type FROM accounts
),
totals AS (
    SELECT choice, count(txn_id) AS n, sum(amount) AS total, sum(is_flagged)::BIGINT AS flags
    FROM choices
    LEFT JOIN accounts
        ON choice = 'All' OR lower(strip_accents(choice)) = lower(strip_accents(account_type))
    LEFT JOIN bank_transactions USING (account_id)
    GROUP BY ALL
),
figures AS (
    SELECT choice, n AS total_txns,
           round(total::DECIMAL(25, 2) * 0.000001, 2)::DECIMAL(20, 2) AS vol_m,
           flags AS flagged,
           (sign(flags) * ((abs(flags) * 20000 + n) // (2 * n)) * 0.01)::DECIMAL(7, 2) AS flag_pct,
           (SELECT count(*) FROM alerts) AS total_alerts
    FROM totals
)
SELECT *, printf('%,d', total_txns) AS txns_text, '₹' || vol_m || 'M' AS volume_text,
       printf('%,d', flagged) AS flagged_text, flag_pct || '%' AS rate_text,
       printf('%,d', total_alerts) AS alerts_text
FROM figures
