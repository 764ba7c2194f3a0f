SELECT
    product_id,
    row_number() OVER ranking AS place,
    revenue,
    100 * sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_pct
FROM (
    SELECT product_id, ${summed_purchases} AS revenue
    FROM silver_events
    WHERE event_type = 'purchase'
    GROUP BY product_id
)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
