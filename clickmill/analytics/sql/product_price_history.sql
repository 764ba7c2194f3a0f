WITH instants AS (
    SELECT
        product_id,
        ts,
        max(price) AS price,
        count(*) AS n,
        max(price) IS DISTINCT FROM lag(max(price)) OVER (PARTITION BY product_id ORDER BY ts) AS changed
    FROM (${timed_events})
    GROUP BY product_id, ts
)
SELECT
    product_id,
    period_no,
    price,
    min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to,
    sum(n)::BIGINT AS n_events
FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY product_id ORDER BY ts) AS period_no FROM instants)
GROUP BY product_id, period_no, price
