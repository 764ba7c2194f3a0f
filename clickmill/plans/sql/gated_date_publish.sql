WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY event_date, user_id, user_session, product_id, event_time, event_type
        ) AS copy_no
    FROM silver_staged
)
SELECT
    event_date,
    count(*) AS n_rows,
    count(*) FILTER (user_id IS NULL OR product_id IS NULL) AS null_keys,
    count(*) FILTER (price <= 0) AS bad_prices,
    count(*) FILTER (event_type NOT IN ('view', 'cart', 'purchase')) AS bad_types,
    count(*) FILTER (copy_no = 2) AS duplicate_groups,
    null_keys + bad_prices + bad_types + duplicate_groups = 0
        AND coalesce(event_date BETWEEN DATE '2019-10-01' AND DATE '2019-10-31', false) AS published,
    CASE WHEN published THEN n_rows ELSE 0 END AS published_rows
FROM numbered
GROUP BY event_date
