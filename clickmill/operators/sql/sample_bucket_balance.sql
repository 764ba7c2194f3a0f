SELECT
    *,
    70 * n_events / sum(n_events) OVER () AS event_ratio,
    70 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_ratio
FROM (
    SELECT
        ((user_id % 70 + 70) % 70)::INTEGER AS bucket,
        count(DISTINCT user_id) AS n_users,
        count(*) AS n_events,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        ${summed_purchases} AS revenue
    FROM silver_events
    GROUP BY bucket
)
