SELECT
    *,
    -- The revenue is taken in billionths, of which ten million make a cent.
    (((revenue * 1e9)::HUGEINT + 5000000 * purchases) // nullif(10000000 * purchases, 0))::DOUBLE / 100
        AS avg_order_value,
    ${conversion_rates}
FROM (
    SELECT event_date, count(DISTINCT user_id) AS unique_users, ${funnel_totals}
    FROM silver_events
    GROUP BY event_date
)
