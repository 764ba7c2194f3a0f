WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_sessions
    FROM (
        SELECT DISTINCT user_id, user_session, product_id
        FROM silver_events
        WHERE event_type = 'view' AND user_session IS NOT NULL
    )
)
SELECT
    one.product_id,
    row_number() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id)::INTEGER AS place,
    other.product_id AS other_product,
    count(*) AS shared_sessions,
    count(*) / one.n_sessions AS confidence
FROM viewed AS one JOIN viewed AS other USING (user_id, user_session)
WHERE one.product_id <> other.product_id
GROUP BY one.product_id, one.n_sessions, other.product_id
QUALIFY place <= 5
