SELECT * FROM bronze_events WHERE price > 0 AND isfinite(price)
