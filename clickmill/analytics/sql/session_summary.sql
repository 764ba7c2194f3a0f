SELECT
    user_id,
    user_session,
    min(ts) AS started_at,
    max(ts) AS ended_at,
    floor(epoch(max(ts) - min(ts)))::BIGINT AS duration_seconds,
    count(DISTINCT product_id) AS n_products,
    ${funnel_totals},
    first(product_id ORDER BY ts, product_id) AS entry_product,
    last(product_id ORDER BY ts, product_id) AS exit_product
FROM (${session_events})
GROUP BY user_id, user_session
