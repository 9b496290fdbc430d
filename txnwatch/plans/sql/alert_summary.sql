WITH totals AS (
    SELECT rule_triggered, account_type, count(*) AS n, sum(amount) AS total
    FROM alerts JOIN bank_transactions USING (txn_id) JOIN accounts USING (account_id)
    GROUP BY ALL
)
SELECT rule_triggered, account_type, n AS total_alerts,
       total::DECIMAL(25, 2) AS total_flagged_amount,
       (sign(total) * (((abs(total) * 200)::HUGEINT + n) // (2 * n)) * 0.01)::DECIMAL(15, 2)
           AS avg_flagged_amount
FROM totals
ORDER BY n DESC, rule_triggered, account_type
