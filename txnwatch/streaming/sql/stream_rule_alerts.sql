SELECT txn_id, rule_triggered, account_id, txn_date, amount
FROM ({rule_hits}) JOIN bank_transactions USING (txn_id)
WHERE rule_triggered
    IN ('Out of State Transaction', 'Late Night Large Transfer', 'Round Amount Suspicious')
