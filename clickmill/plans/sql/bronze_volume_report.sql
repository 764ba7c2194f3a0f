SELECT *, (SELECT count(*) FROM bronze_events) AS total_rows FROM (${daily_volume})
