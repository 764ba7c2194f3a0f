SELECT
    product_id,
    arg_max(price, recency) AS price,
    arg_max(category_id, recency) AS category_id,
    arg_max(category_code, recency) AS category_code,
    arg_max(brand, recency) AS brand,
    min(event_ts) AS first_seen,
    max(event_ts) AS last_seen
FROM (
    SELECT *, row_number() OVER (ORDER BY event_ts, kafka_partition, kafka_offset) AS recency
    FROM bronze_events
    WHERE product_id IS NOT NULL AND event_ts IS NOT NULL AND price > 0 AND isfinite(price)
)
GROUP BY product_id
