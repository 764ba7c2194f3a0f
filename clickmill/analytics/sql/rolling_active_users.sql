WITH active AS (
    SELECT DISTINCT user_id, event_date AS seen, min(event_date) OVER (PARTITION BY user_id) AS first_seen
    FROM silver_events
)
SELECT
    event_date,
    count(*) FILTER (seen = event_date) AS users_1d,
    count(*) FILTER (first_seen = event_date) AS new_users,
    count(DISTINCT user_id) FILTER (seen > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT event_date FROM silver_events)
JOIN active ON seen BETWEEN event_date - 27 AND event_date
GROUP BY event_date
