SELECT
    ts::DATE AS order_date,
    count(*) AS n_orders,
    count(*) FILTER (pieces > 1) AS multi_piece_orders,
    count(DISTINCT user_id) AS buyers,
    sum(order_value) AS revenue,
    avg(order_value) AS mean_order_value,
    avg(pieces) AS mean_pieces,
    max(order_value) AS max_order_value
FROM (
    SELECT user_id, user_session, ts, count(*) AS pieces, sum(price) AS order_value
    FROM (${timed_events})
    WHERE event_type = 'purchase'
    GROUP BY ALL
)
GROUP BY order_date
