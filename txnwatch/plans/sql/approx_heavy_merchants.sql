SELECT merchant_key, count(*) AS est_txns, (sum(count(*)) OVER ())::BIGINT AS all_txns
FROM ({merchant_visits})
GROUP BY merchant_key
QUALIFY est_txns * 200 >= all_txns
