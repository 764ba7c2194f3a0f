SELECT
    event_date,
    count(*) AS n_events,
    count(seconds) AS n_measured,
    count(*) FILTER (seconds < 0) AS n_early,
    count(*) FILTER (seconds > 3600) AS n_over_hour,
    list(seconds ORDER BY seconds NULLS LAST)[(50 * count(seconds) + 99) // 100] AS p50_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(99 * count(seconds) + 99) // 100] AS p99_seconds,
    max(seconds) AS max_seconds
FROM (
    SELECT event_date, floor(((${published_micros}) - epoch_us(event_ts)) / 1000000)::BIGINT AS seconds
    FROM bronze_events
)
GROUP BY event_date
