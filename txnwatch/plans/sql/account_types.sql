SELECT account_type FROM accounts GROUP BY ALL ORDER BY ALL
