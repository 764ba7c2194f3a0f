SELECT
    user_id,
    max(burst) AS peak_burst,
    first(ts ORDER BY burst DESC, ts) AS peak_ts,
    count(*) AS n_events,
    count(DISTINCT product_id) AS n_products,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS burst
    FROM (${timed_events})
)
GROUP BY user_id
HAVING peak_burst >= 10
