SELECT
    row_no,
    nullif(event_time, '') AS event_time,
    nullif(event_type, '') AS event_type,
    try_cast(regexp_extract(product_id, '\A *([+-]?\d+) *\z', 1) AS BIGINT) AS product_id,
    try_cast(regexp_extract(category_id, '\A *([+-]?\d+) *\z', 1) AS BIGINT) AS category_id,
    nullif(category_code, '') AS category_code,
    nullif(brand, '') AS brand,
    CASE WHEN isfinite(number) THEN number END AS price,
    try_cast(regexp_extract(user_id, '\A *([+-]?\d+) *\z', 1) AS BIGINT) AS user_id,
    nullif(user_session, '') AS user_session
FROM (
    SELECT
        *,
        try_cast(
            regexp_extract(price, '\A *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *\z', 1) AS DOUBLE
        ) AS number
    FROM export_rows
)
