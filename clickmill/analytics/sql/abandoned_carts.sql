WITH steps AS (${session_events}),
carts AS (
    SELECT
        user_id,
        user_session,
        product_id,
        max(ts) AS last_cart_ts,
        count(*) AS n_carts,
        last(price ORDER BY ts, price) AS price
    FROM steps
    WHERE event_type = 'cart'
    GROUP BY ALL
)
SELECT carts.*, min(later.ts) AS recovered_ts
FROM carts
LEFT JOIN (FROM steps WHERE event_type = 'purchase') AS later
    ON later.user_id = carts.user_id AND later.product_id = carts.product_id AND later.ts >= last_cart_ts
GROUP BY ALL
HAVING count(*) FILTER (later.user_session = carts.user_session) = 0
