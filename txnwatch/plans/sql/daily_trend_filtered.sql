SELECT txn_date::DATE AS day, count(*) AS total, sum(is_flagged)::BIGINT AS flagged
FROM bank_transactions JOIN accounts USING (account_id)
WHERE txn_date >= TIMESTAMP '2025-10-02' AND lower(strip_accents(account_type)) = 'savings'
GROUP BY ALL
ORDER BY day
