SELECT * FROM ({city_mismatches_all}) ORDER BY amount DESC, txn_id LIMIT 20
