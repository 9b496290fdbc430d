WITH checked AS (
    SELECT DISTINCT *,
           CASE
               WHEN customer_name IS NULL OR account_type IS NULL OR branch IS NULL
                   OR city IS NULL OR opened_date IS NULL OR balance IS NULL THEN 'missing_value'
               WHEN length(account_type) > 50
                   OR greatest(length(customer_name), length(branch), length(city)) > 100
                   THEN 'too_long'
               WHEN abs(balance) >= 10000000000000 THEN 'out_of_range'
               ELSE 'loaded'
           END AS status
    FROM account_intake
)
SELECT intake_id, status,
       (SELECT coalesce(max(account_id), 0) FROM accounts) + row_number() OVER (ORDER BY intake_id)
           AS account_id,
       customer_name, account_type, branch, city, opened_date, balance::DECIMAL(15, 2) AS balance
FROM checked
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT intake_id, status FROM checked WHERE status <> 'loaded'
