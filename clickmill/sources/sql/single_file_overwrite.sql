SELECT * FROM (${daily_volume})
