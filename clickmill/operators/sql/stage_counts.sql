SELECT event_date, views, carts, purchases FROM (${daily_metrics})
