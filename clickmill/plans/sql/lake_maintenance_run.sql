SELECT
    step_no,
    event_date,
    count(*) AS silver_rows,
    sum(price::DECIMAL(38, 9))::DOUBLE AS price_sum,
    count(DISTINCT user_id) AS unique_users,
    ${funnel_totals}
FROM (
    SELECT unnest([1, 2, 3]) AS step_no, * FROM (${cleaned_early_events})
    UNION ALL
    SELECT unnest([4, 5]), * FROM (${cleaned_events})
)
GROUP BY step_no, event_date
