SELECT event_date, revenue FROM (${daily_metrics})
