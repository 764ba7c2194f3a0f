WITH landed AS (FROM bronze_events WHERE event_date BETWEEN DATE '2019-10-11' AND DATE '2019-10-20'),
repaired AS (
    SELECT *, false AS rebuilt
    FROM silver_staged
    WHERE event_date IS NULL OR event_date NOT BETWEEN DATE '2019-10-11' AND DATE '2019-10-20'
    UNION ALL BY NAME
    (WITH bronze_events AS (FROM landed) SELECT *, true AS rebuilt FROM (${cleaned_events}))
)
SELECT
    event_date,
    rebuilt,
    count(*) AS n_rows,
    count(DISTINCT user_id) AS unique_users,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM repaired
GROUP BY ALL
