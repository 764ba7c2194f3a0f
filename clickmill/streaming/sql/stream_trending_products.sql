SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INTEGER AS place,
    product_id,
    count(*) AS views
FROM (
    SELECT product_id, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (${timed_events})
    WHERE event_type = 'view'
)
GROUP BY window_start, product_id
QUALIFY place <= 5
