WITH hours AS (
    SELECT hour_start, count(ts) AS n_events
    FROM range(TIMESTAMP '2019-10-01', TIMESTAMP '2019-11-01', INTERVAL 1 HOUR) AS clock (hour_start)
    LEFT JOIN (${timed_events}) ON date_trunc('hour', ts) = hour_start
    GROUP BY hour_start
)
SELECT
    *,
    median(n_events) OVER (PARTITION BY hour(hour_start))::BIGINT AS usual_events,
    CASE
        WHEN n_events > 3 * usual_events THEN 'surge'
        WHEN 3 * n_events < usual_events THEN 'drop'
        ELSE 'normal'
    END AS status
FROM hours
