SELECT txn_id, account_id, customer_name, amount,
       (sign(history_amount)
           * (((abs(history_amount) * 200)::HUGEINT + history_txns) // (2 * history_txns))
           * 0.01)::DECIMAL(15, 2) AS account_avg,
       round(threshold::DECIMAL(25, 6), 2)::DOUBLE AS threshold_3std,
       is_flagged
FROM bank_transactions
JOIN ({account_thresholds}) USING (account_id)
JOIN accounts USING (account_id)
WHERE amount > threshold AND account_stddev > 0
ORDER BY amount DESC, txn_id
LIMIT 20
