SELECT *, invalid_rows * 20 > n_rows AS alert
FROM (
    SELECT
        date_trunc('hour', make_timestamp(epoch_us(event_ts))) AS hour_start,
        count(*) AS n_rows,
        count(*) FILTER (user_id IS NULL) AS null_users,
        count(*) FILTER (product_id IS NULL) AS null_products,
        count(*) - count(*) FILTER (event_type IN ('view', 'cart', 'purchase')) AS bad_types,
        count(*) - count(*) FILTER (price > 0 AND isfinite(price)) AS bad_prices,
        count(*) FILTER (NOT ${valid_row}) AS invalid_rows
    FROM bronze_events
    GROUP BY hour_start
)
