SELECT * FROM (${daily_metrics}) ORDER BY event_date NULLS FIRST LIMIT 35
