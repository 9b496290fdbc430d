WITH moves AS (
    SELECT account_id, changed_at, arg_max(city, update_id) AS city
    FROM account_updates
    GROUP BY ALL
)
SELECT txn_id, txn.account_id, txn_date, amount, txn.city AS txn_city,
       coalesce(moves.city, accounts.city) AS home_city, changed_at AS home_since
FROM bank_transactions AS txn
ASOF LEFT JOIN moves ON moves.account_id = txn.account_id AND changed_at <= txn_date
LEFT JOIN accounts ON accounts.account_id = txn.account_id
WHERE lower(strip_accents(txn_city)) <> lower(strip_accents(home_city))
