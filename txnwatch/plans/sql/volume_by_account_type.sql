WITH totals AS (
    SELECT account_type, count(*) AS n, sum(amount) AS total, sum(is_flagged)::BIGINT AS flags
    FROM bank_transactions JOIN accounts USING (account_id)
    GROUP BY ALL
)
SELECT account_type, n AS total_transactions, total::DECIMAL(25, 2) AS total_amount,
       (sign(total) * (((abs(total) * 200)::HUGEINT + n) // (2 * n)) * 0.01)::DECIMAL(15, 2)
           AS avg_amount,
       flags AS total_flagged
FROM totals
ORDER BY n DESC, account_type
