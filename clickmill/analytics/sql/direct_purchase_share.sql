SELECT
    category_l1,
    count(*) AS purchases,
    count(*) FILTER (class = 'carted') AS carted_purchases,
    count(*) FILTER (class = 'direct') AS direct_purchases,
    count(*) FILTER (class = 'sessionless') AS sessionless_purchases,
    coalesce(sum(price) FILTER (class = 'direct'), 0) AS direct_revenue,
    100 * direct_purchases / purchases AS direct_pct
FROM (
    SELECT
        *,
        CASE
            WHEN user_session IS NULL THEN 'sessionless'
            WHEN bool_or(event_type = 'cart') OVER (PARTITION BY user_id, user_session, product_id) THEN 'carted'
            ELSE 'direct'
        END AS class
    FROM silver_events
)
WHERE event_type = 'purchase'
GROUP BY category_l1
