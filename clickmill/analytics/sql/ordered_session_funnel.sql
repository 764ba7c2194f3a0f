WITH started AS (
    SELECT
        *,
        min(ts) FILTER (event_type = 'view') OVER (PARTITION BY user_id, user_session, product_id) AS start_ts
    FROM (${session_events})
),
journeys AS (
    SELECT
        start_ts,
        min(ts) FILTER (event_type = 'cart') AS cart_ts,
        max(ts) FILTER (event_type = 'purchase') AS purchase_ts
    FROM started
    WHERE ts >= start_ts
    GROUP BY user_id, user_session, product_id, start_ts
)
SELECT
    start_ts::DATE AS start_date,
    count(*) AS viewed,
    count(cart_ts) AS carted,
    count(*) FILTER (purchase_ts >= cart_ts) AS bought,
    100 * carted / viewed AS cart_pct,
    100 * bought / nullif(carted, 0) AS buy_pct
FROM journeys
GROUP BY start_date
