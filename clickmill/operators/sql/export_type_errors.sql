WITH typed AS (${typed_events})
SELECT row_no, field_name, raw_value
FROM export_rows AS raw
JOIN typed USING (row_no),
LATERAL (
    VALUES
        ('product_id', raw.product_id, typed.product_id IS NULL),
        ('category_id', raw.category_id, typed.category_id IS NULL),
        ('user_id', raw.user_id, typed.user_id IS NULL),
        ('price', raw.price, typed.price IS NULL)
) AS numbers (field_name, raw_value, unreadable)
WHERE unreadable AND raw_value <> ''
UNION ALL
SELECT row_no, 'event_time', event_time FROM export_rows WHERE (${stated_time}) IS NULL
