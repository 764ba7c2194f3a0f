SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        user_id,
        (DATE '2019-11-01' - max(event_date))::INTEGER AS recency_days,
        count(*) AS purchases,
        ${summed_purchases} AS spend
    FROM silver_events
    WHERE event_type = 'purchase' AND event_date < DATE '2019-11-01'
    GROUP BY user_id
)
