SELECT
    purchase.user_id,
    purchase.user_session,
    purchase.product_id,
    purchase.event_time,
    purchase.price,
    count(touch.ts) AS n_touches,
    first(touch.product_id ORDER BY touch.ts DESC, touch.product_id) AS source_product,
    max(touch.ts) AS source_ts
FROM (FROM silver_events WHERE event_type = 'purchase') AS purchase
LEFT JOIN (FROM (${timed_events}) WHERE event_type = 'view') AS touch
    ON touch.user_id = purchase.user_id
    AND touch.product_id <> purchase.product_id
    AND epoch_us(purchase.event_ts) - epoch_us(touch.ts) BETWEEN 1 AND 604800000000
GROUP BY ALL
