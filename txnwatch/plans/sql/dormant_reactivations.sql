SELECT waking.txn_id, waking.account_id, waking.txn_date, waking.pause // 86400 AS idle_days,
       count(*) AS week_txns, sum(later.amount)::DECIMAL(25, 2) AS week_amount,
       count(*) FILTER (later.is_flagged = 1) AS week_flagged
FROM ({with_previous}) AS waking
JOIN bank_transactions AS later
    ON later.account_id = waking.account_id
    AND later.txn_date >= waking.txn_date
    AND later.txn_date < waking.txn_date + INTERVAL 7 DAY
WHERE waking.pause >= 90 * 86400
GROUP BY ALL
