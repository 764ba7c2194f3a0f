SELECT
    category_l1,
    row_number() OVER (PARTITION BY category_l1 ORDER BY revenue DESC, product_id)::INTEGER AS place,
    * EXCLUDE (category_l1)
FROM (
    SELECT
        category_l1,
        product_id,
        count(*) AS purchases,
        count(DISTINCT user_id) AS buyers,
        ${summed_purchases} AS revenue
    FROM (${categorised_filter})
    WHERE event_type = 'purchase'
    GROUP BY ALL
)
QUALIFY place <= 10
