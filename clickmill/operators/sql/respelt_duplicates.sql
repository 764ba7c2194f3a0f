SELECT
    event_date,
    count(*) AS surplus_events,
    count(*) FILTER (event_type = 'purchase') AS surplus_purchases,
    ${summed_purchases} AS surplus_revenue
FROM (
    FROM silver_events
    WHERE event_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_date, user_id, user_session, product_id, event_ts, event_type ORDER BY price DESC
    ) > 1
)
GROUP BY event_date
