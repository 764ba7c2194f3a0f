WITH weekly AS (
    SELECT *, min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT *, date_trunc('week', event_date)::DATE AS monday FROM silver_events WHERE event_date IS NOT NULL)
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weekly GROUP BY cohort_week)
SELECT
    cohort_week,
    ((monday - cohort_week) // 7)::INTEGER AS week_no,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    100 * active_users / cohort_users AS retention_pct
FROM weekly JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_users
