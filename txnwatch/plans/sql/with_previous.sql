-- Every transaction beside the one before it in its account.
SELECT *, date_sub('second', prev_txn_date, txn_date) AS pause
FROM (
    SELECT *, lag(txn_id) OVER history AS prev_txn_id, lag(txn_date) OVER history AS prev_txn_date,
           lag(city) OVER history AS prev_city
    FROM bank_transactions
    WINDOW history AS (PARTITION BY account_id ORDER BY txn_date, txn_id)
)
