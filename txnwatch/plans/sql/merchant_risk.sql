WITH visits AS ({merchant_visits})
SELECT merchant_key, count(*) AS txns, sum(amount)::DECIMAL(25, 2) AS total_amount,
       count(*) FILTER (flag) AS flagged, count(DISTINCT account_id) AS account_count,
       count(DISTINCT account_id) FILTER (flag) AS flagged_accounts,
       avg(flag::INTEGER) AS flag_rate,
       avg(flag::INTEGER) / (SELECT nullif(avg(flag::INTEGER), 0) FROM visits) AS lift
FROM visits
GROUP BY merchant_key
