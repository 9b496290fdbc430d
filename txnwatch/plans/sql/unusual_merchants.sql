WITH visits AS (
    SELECT *,
           row_number() OVER (PARTITION BY account_id, merchant_key ORDER BY txn_date, txn_id) = 1
               AS is_first
    FROM ({merchant_visits})
)
SELECT txn_id, account_id, txn_date, amount, merchant_key,
       count(*) OVER earlier AS prior_txns,
       count(*) FILTER (is_first) OVER earlier AS prior_merchants
FROM visits
WINDOW earlier AS (
    PARTITION BY account_id ORDER BY txn_date, txn_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY is_first AND prior_txns >= 20 AND amount >= 10000
