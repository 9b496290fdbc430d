WITH RECURSIVE visits AS MATERIALIZED ({merchant_visits}),
scores AS (
    SELECT 0 AS step, account_id, avg(flag::INTEGER) AS own_rate, avg(flag::INTEGER) AS risk
    FROM visits
    GROUP BY account_id
    UNION ALL
    SELECT step + 1, account_id, own_rate, 0.5 * own_rate + 0.5 * avg(merchant_risk)
    FROM (
        SELECT step, account_id, own_rate,
               avg(risk) OVER (PARTITION BY merchant_key) AS merchant_risk
        FROM scores JOIN visits USING (account_id)
        WHERE step < 10
    )
    GROUP BY step, account_id, own_rate
)
SELECT account_id, own_rate, risk FROM scores WHERE step = 10
