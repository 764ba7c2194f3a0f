SELECT user_id, count(*) AS open_products, sum(price) AS cart_value, max(cart_ts) AS last_cart_ts
FROM (
    SELECT
        user_id,
        max(ts) FILTER (event_type = 'cart') AS cart_ts,
        max(ts) FILTER (event_type = 'purchase') AS bought_ts,
        last(price ORDER BY ts, price) FILTER (event_type = 'cart') AS price
    FROM (${timed_events})
    GROUP BY user_id, product_id
)
WHERE cart_ts > coalesce(bought_ts, '-infinity')
GROUP BY user_id
