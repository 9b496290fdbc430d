SELECT rule_triggered, count(*) AS total FROM alerts GROUP BY ALL ORDER BY 2 DESC, 1
