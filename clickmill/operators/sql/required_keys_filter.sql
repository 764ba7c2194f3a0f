SELECT * FROM bronze_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
