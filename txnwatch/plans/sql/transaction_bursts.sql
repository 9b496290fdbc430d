WITH numbered AS (
    SELECT *,
           count(*) FILTER (pause >= 360) OVER (PARTITION BY account_id ORDER BY txn_date, txn_id)
               AS burst
    FROM ({with_previous})
)
SELECT account_id, first(txn_id ORDER BY txn_date, txn_id) AS first_txn_id,
       min(txn_date) AS started_at, max(txn_date) AS ended_at, count(*) AS txns,
       sum(amount)::DECIMAL(25, 2) AS total_amount, count(*) FILTER (is_flagged = 1) AS flagged
FROM numbered
GROUP BY account_id, burst
HAVING count(*) >= 2
