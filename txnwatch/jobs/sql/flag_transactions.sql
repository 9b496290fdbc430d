SELECT * REPLACE (
    if(txn_id IN (SELECT txn_id FROM ({rule_hits})), 1, is_flagged)::TINYINT AS is_flagged
)
FROM bank_transactions
