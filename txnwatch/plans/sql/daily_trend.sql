SELECT txn_date::DATE AS day, count(*) AS total, sum(is_flagged)::BIGINT AS flagged
FROM bank_transactions
WHERE txn_date >= TIMESTAMP '2025-10-02'
GROUP BY ALL
ORDER BY day
