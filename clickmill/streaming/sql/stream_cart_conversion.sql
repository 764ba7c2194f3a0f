WITH timed AS (${timed_events})
SELECT
    user_id,
    user_session,
    product_id,
    cart.event_time AS cart_time,
    purchase.event_time AS purchase_time,
    floor(epoch(purchase.ts - cart.ts))::BIGINT AS delay_seconds,
    purchase.price
FROM (FROM timed WHERE event_type = 'cart') AS cart
JOIN (FROM timed WHERE event_type = 'purchase') AS purchase USING (user_id, user_session, product_id)
WHERE purchase.ts BETWEEN cart.ts AND cart.ts + INTERVAL 1 HOUR
