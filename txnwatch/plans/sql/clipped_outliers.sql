WITH RECURSIVE thresholds AS (
    SELECT account_id, 1 AS round_no, threshold, history_txns AS remaining
    FROM ({account_thresholds})
    WHERE account_stddev > 0
    UNION ALL
    SELECT account_id, round_no + 1, round(avg(amount) + 3 * stddev_pop(amount), 6), count(*)
    FROM thresholds JOIN bank_transactions USING (account_id)
    WHERE amount <= threshold
    GROUP BY account_id, round_no, remaining
    HAVING count(*) < remaining AND stddev_pop(amount) > 0
)
SELECT txn_id, account_id, amount, min(round_no) AS round_no,
       arg_min(threshold, round_no) AS threshold
FROM bank_transactions JOIN thresholds USING (account_id)
WHERE amount > threshold
GROUP BY ALL
