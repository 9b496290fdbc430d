WITH all_txns AS (
    FROM bank_transactions
    UNION ALL BY NAME
    FROM ({load_transactions}) WHERE status = 'loaded'
)
SELECT txn_date::DATE AS day, account_type, count(*) AS txns,
       sum(amount)::DECIMAL(25, 2) AS total_amount, count(*) FILTER (is_flagged = 1) AS flagged,
       count(intake_id) AS new_txns
FROM all_txns JOIN accounts USING (account_id)
GROUP BY ALL
