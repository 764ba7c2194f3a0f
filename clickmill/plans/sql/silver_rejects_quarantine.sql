SELECT
    kafka_partition,
    kafka_offset,
    'duplicate' AS reason,
    first_value(kafka_partition) OVER copies AS kept_partition,
    first_value(kafka_offset) OVER copies AS kept_offset
FROM bronze_events
WHERE ${valid_row}
WINDOW copies AS (
    PARTITION BY user_id, user_session, product_id, event_time, event_type
    ORDER BY kafka_partition, kafka_offset
)
QUALIFY row_number() OVER copies > 1
UNION ALL
SELECT
    kafka_partition,
    kafka_offset,
    CASE
        WHEN user_id IS NULL THEN 'missing_user'
        WHEN product_id IS NULL THEN 'missing_product'
        WHEN event_type IN ('view', 'cart', 'purchase') THEN 'bad_price'
        ELSE 'bad_type'
    END,
    NULL,
    NULL
FROM bronze_events
WHERE NOT ${valid_row}
