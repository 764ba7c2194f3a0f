SELECT event_date, view_to_cart_rate FROM (${daily_metrics})
