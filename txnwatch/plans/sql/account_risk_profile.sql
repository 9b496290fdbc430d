WITH txns AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, txn_date::DATE) AS that_day,
           lower(strip_accents(city)) AS place
    FROM bank_transactions
),
per_rule AS (
    SELECT account_id, rule_triggered, count(*) AS n
    FROM alerts JOIN bank_transactions USING (txn_id)
    GROUP BY ALL
),
alerted AS (
    SELECT account_id, sum(n) AS n, first(rule_triggered ORDER BY n DESC, rule_triggered) AS top
    FROM per_rule
    GROUP BY account_id
)
SELECT account_id, count(txn_id) AS txns, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount,
       max(txn_date) AS last_txn_date, count(DISTINCT txn_date::DATE) AS active_days,
       coalesce(max(that_day), 0) AS busiest_day_txns,
       count(*) FILTER (hour(txn_date) < 4) AS night_txns,
       count(*) FILTER (place <> lower(strip_accents(accounts.city))) AS away_txns,
       count(DISTINCT place) AS cities, count(*) FILTER (is_flagged = 1) AS flagged,
       coalesce(max(n), 0)::BIGINT AS alert_count, max(top) AS top_rule
FROM accounts LEFT JOIN txns USING (account_id) LEFT JOIN alerted USING (account_id)
GROUP BY account_id
