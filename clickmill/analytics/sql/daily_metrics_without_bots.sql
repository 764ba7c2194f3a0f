WITH people AS (FROM silver_events ANTI JOIN (${suspect_bot_users}) USING (user_id))
SELECT * FROM (WITH silver_events AS (FROM people) SELECT * FROM (${daily_metrics}))
