WITH RECURSIVE followed AS (
    SELECT product_id, lead(event_type) OVER in_order AS next_type, lead(product_id) OVER in_order AS next_product
    FROM (${session_events})
    WHERE event_type IN ('view', 'purchase')
    WINDOW in_order AS (PARTITION BY user_id, user_session ORDER BY ts, event_type = 'purchase', product_id)
    QUALIFY event_type = 'view'
),
chances (step, product_id, chance) AS (
    SELECT DISTINCT 0, product_id, 0::DOUBLE FROM followed
    UNION ALL
    SELECT
        own.step + 1,
        own.product_id,
        avg(CASE next_type WHEN 'purchase' THEN 1 WHEN 'view' THEN onward.chance ELSE 0 END)
    FROM followed
    JOIN chances AS own USING (product_id)
    LEFT JOIN chances AS onward ON onward.product_id = next_product
    WHERE own.step < 10
    GROUP BY ALL
)
SELECT
    product_id,
    count(*) AS views,
    count(*) FILTER (next_type = 'purchase') / count(*) AS next_step_probability,
    chance AS purchase_probability
FROM followed JOIN (FROM chances WHERE step = 10) USING (product_id)
GROUP BY product_id, chance
