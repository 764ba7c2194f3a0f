WITH in_month AS (
    FROM (${categorised_filter}) WHERE event_date BETWEEN DATE '2019-10-01' AND DATE '2019-10-31'
),
calendar AS (
    SELECT category_l1, DATE '2019-10-01' + unnest(range(31))::INTEGER AS event_date
    FROM (SELECT DISTINCT category_l1 FROM in_month)
),
days AS (
    SELECT category_l1, event_date, ${summed_purchases} AS revenue
    FROM calendar LEFT JOIN in_month USING (category_l1, event_date)
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER so_far AS revenue_to_date,
    sum(revenue) OVER (so_far ROWS 6 PRECEDING) AS revenue_7d,
    revenue / nullif(lag(revenue, 7) OVER so_far, 0) AS week_ratio
FROM days
WINDOW so_far AS (PARTITION BY category_l1 ORDER BY event_date)
