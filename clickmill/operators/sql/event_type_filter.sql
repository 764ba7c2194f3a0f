SELECT * FROM bronze_events WHERE event_type IN ('view', 'cart', 'purchase')
