SELECT txn_id, account_id, txn_date, city, prev_txn_id, prev_city, pause AS seconds_apart
FROM ({with_previous})
WHERE txn_date <= prev_txn_date + INTERVAL 3600 SECOND
    AND lower(strip_accents(city)) <> lower(strip_accents(prev_city))
