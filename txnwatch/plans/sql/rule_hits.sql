SELECT txn_id, 'High Value Single Transaction' AS rule_triggered FROM ({amount_outliers_all})
UNION ALL SELECT txn_id, 'Rapid Successive Transactions' FROM ({rapid_transactions_all})
UNION ALL SELECT txn_id, 'Out of State Transaction' FROM ({city_mismatches_all})
UNION ALL SELECT txn_id, 'Late Night Large Transfer' FROM ({late_night_transfers})
UNION ALL SELECT txn_id, 'Round Amount Suspicious' FROM ({round_amounts})
