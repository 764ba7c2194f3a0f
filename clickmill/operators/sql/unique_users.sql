SELECT event_date, unique_users FROM (${daily_metrics})
