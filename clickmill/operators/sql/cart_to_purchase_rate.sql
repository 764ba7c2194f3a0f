SELECT event_date, cart_to_purchase_rate FROM (${daily_metrics})
