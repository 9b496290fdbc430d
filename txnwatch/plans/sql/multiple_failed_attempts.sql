WITH failures AS (
    SELECT DISTINCT * FROM payment_attempts WHERE lower(trim(status, ' ')) IN ('declined', 'timeout')
)
SELECT txn_id, t.account_id, txn_date, t.amount, count(*) AS failed_attempts,
       coalesce(sum(f.amount), 0)::DECIMAL(25, 2) AS failed_amount, 'log' AS evidence
FROM bank_transactions t
JOIN failures f
  ON f.account_id = t.account_id AND attempted_at BETWEEN txn_date - INTERVAL 15 MINUTE AND txn_date
GROUP BY ALL
HAVING count(*) >= 2
