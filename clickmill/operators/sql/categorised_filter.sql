SELECT * FROM silver_events WHERE category_l1 IS NOT NULL
