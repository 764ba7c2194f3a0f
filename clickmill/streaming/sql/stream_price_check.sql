WITH usual AS (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS usual_price
    FROM silver_events
    GROUP BY product_id
)
SELECT
    kafka_partition,
    kafka_offset,
    product_id,
    price,
    usual_price,
    CASE WHEN price > 2 * usual_price THEN 'high' WHEN price < usual_price / 2 THEN 'low' END AS direction
FROM bronze_events
JOIN usual USING (product_id)
WHERE price > 0 AND isfinite(price) AND direction IS NOT NULL
