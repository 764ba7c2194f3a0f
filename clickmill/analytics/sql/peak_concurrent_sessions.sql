WITH spans AS (
    SELECT min(ts) AS opens, max(ts) AS closes
    FROM (${session_events})
    WHERE ts >= TIMESTAMP '2019-10-01' AND ts < TIMESTAMP '2019-11-01'
    GROUP BY user_id, user_session
),
instants (instant) AS (
    FROM range(TIMESTAMP '2019-10-01', TIMESTAMP '2019-11-01', INTERVAL 1 DAY)
    UNION SELECT opens FROM spans
),
levels AS (
    SELECT instant, instant::DATE AS event_date, count(opens) AS n_open
    FROM instants LEFT JOIN spans ON instant BETWEEN opens AND closes
    GROUP BY ALL
)
SELECT
    event_date,
    (SELECT count(*) FROM spans WHERE event_date BETWEEN opens::DATE AND closes::DATE) AS open_sessions,
    max(n_open) AS peak_sessions,
    first(instant ORDER BY n_open DESC, instant) FILTER (n_open > 0) AS peak_ts
FROM levels
GROUP BY event_date
