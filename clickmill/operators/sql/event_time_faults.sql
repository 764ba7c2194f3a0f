SELECT
    CASE
        WHEN event_date < DATE '2019-10-01' THEN 'too_early'
        WHEN event_date > DATE '2019-10-31' THEN 'too_late'
        WHEN event_time IS NULL THEN 'missing'
        ELSE 'unreadable'
    END AS fault,
    regexp_replace(event_time, '[0-9]', '9', 'g') AS pattern,
    count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users,
    min(event_time) AS example
FROM bronze_events
WHERE event_date IS NULL OR event_date NOT BETWEEN DATE '2019-10-01' AND DATE '2019-10-31'
GROUP BY fault, pattern
