WITH checked AS (
    SELECT DISTINCT *,
           CASE
               WHEN account_id IS NULL OR txn_date IS NULL OR amount IS NULL
                   OR txn_type IS NULL OR city IS NULL THEN 'missing_value'
               WHEN length(txn_type) > 50 OR length(city) > 100 OR length(merchant) > 150
                   THEN 'too_long'
               WHEN abs(amount) >= 10000000000000 THEN 'out_of_range'
               WHEN account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_account'
               ELSE 'loaded'
           END AS status
    FROM txn_intake
)
SELECT intake_id, status,
       (SELECT coalesce(max(txn_id), 0) FROM bank_transactions)
           + row_number() OVER (ORDER BY intake_id) AS txn_id,
       account_id, date_trunc('second', txn_date + INTERVAL 500 MILLISECOND) AS txn_date,
       amount::DECIMAL(15, 2) AS amount, txn_type, merchant, city, is_flagged
FROM checked
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT intake_id, status FROM checked WHERE status <> 'loaded'
