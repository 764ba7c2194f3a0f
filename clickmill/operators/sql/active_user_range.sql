SELECT
    date_trunc('month', event_date)::DATE AS month_start,
    count(*) AS n_days,
    min(unique_users) AS min_users,
    max(unique_users) AS max_users,
    first(event_date ORDER BY unique_users, event_date) AS min_date,
    first(event_date ORDER BY unique_users DESC, event_date) AS max_date
FROM (${daily_metrics})
WHERE event_date IS NOT NULL
GROUP BY month_start
