WITH requests AS (
    SELECT DISTINCT user_id, true AS erased FROM silver_staged WHERE event_date = DATE '2019-10-31'
)
SELECT
    event_date,
    count(erased) FILTER (NOT cleaned) AS bronze_erased,
    count(*) FILTER (NOT cleaned) - bronze_erased AS bronze_rows,
    count(erased) FILTER (cleaned) AS silver_erased,
    count(*) FILTER (cleaned) - silver_erased AS silver_rows,
    if(silver_rows > 0, count(DISTINCT user_id) FILTER (stays), NULL) AS unique_users,
    if(silver_rows > 0, count(paid), NULL) AS purchases,
    if(silver_rows > 0, coalesce(sum(paid::DECIMAL(38, 9)), 0)::DOUBLE, NULL) AS revenue
FROM (
    SELECT *, cleaned AND erased IS NULL AS stays, if(stays AND event_type = 'purchase', price, NULL) AS paid
    FROM (
        SELECT event_date, user_id, event_type, price, false AS cleaned FROM bronze_events
        UNION ALL
        SELECT event_date, user_id, event_type, price, true FROM (${cleaned_events})
    )
    LEFT JOIN requests USING (user_id)
)
GROUP BY event_date
