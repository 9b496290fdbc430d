SELECT txn_date::DATE AS day, account_type, count(*) AS total,
       sum(amount)::DECIMAL(25, 2) AS total_amount, sum(is_flagged)::BIGINT AS flagged
FROM bank_transactions JOIN accounts USING (account_id)
GROUP BY ALL
