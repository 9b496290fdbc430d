SELECT (SELECT count(*) FROM accounts) AS account_rows,
       count(*) AS transaction_rows,
       (SELECT count(*) FROM alerts) AS alert_rows,
       count(*) FILTER (is_flagged = 1) AS flagged_txns,
       ((flagged_txns * 2000 + count(*)) // nullif(2 * count(*), 0) * 0.1)::DECIMAL(4, 1)
           AS flagged_pct
FROM bank_transactions
