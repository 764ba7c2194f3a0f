SELECT views + carts + purchases AS n_events, *
FROM (SELECT ${funnel_totals}, count(DISTINCT user_id) AS unique_users FROM silver_events)
