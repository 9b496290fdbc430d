WITH counts AS (
    SELECT if(is_flagged = 1, 'Flagged', 'Clean') AS status, count(*) AS total
    FROM bank_transactions
    GROUP BY ALL
)
SELECT status, total, ((total * 20000 + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS pct
FROM (SELECT *, (SELECT count(*) FROM bank_transactions) AS n FROM counts)
