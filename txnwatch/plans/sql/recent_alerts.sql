SELECT txn_id, customer_name, account_type,
       concat('₹', if(txn.amount < 0, '-', ''), printf('%,d', trunc(abs(txn.amount))::BIGINT),
              right(txn.amount::VARCHAR, 3)) AS amount,
       txn_type, rule_triggered, txn_date,
       if(txn.city = home.city, '✅ Same', '🚨 Mismatch') AS city_flag
FROM alerts JOIN bank_transactions AS txn USING (txn_id) JOIN accounts AS home USING (account_id)
ORDER BY txn_date DESC, txn_id, alert_id
LIMIT 10
