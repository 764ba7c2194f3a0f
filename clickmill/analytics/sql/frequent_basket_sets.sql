WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, user_session) AS basket, product_id
    FROM silver_events
    WHERE event_type IN ('cart', 'purchase') AND user_session IS NOT NULL
),
rated AS (
    SELECT *, max(basket) OVER () AS total, count(*) OVER (PARTITION BY product_id) / max(basket) OVER () AS share
    FROM items
),
subsets (product_a, product_b, product_c, total, by_chance) AS (
    SELECT a.product_id, b.product_id, NULL::BIGINT, a.total, a.share * b.share
    FROM rated AS a JOIN rated AS b USING (basket)
    WHERE a.product_id < b.product_id
    UNION ALL
    SELECT a.product_id, b.product_id, c.product_id, a.total, a.share * b.share * c.share
    FROM rated AS a JOIN rated AS b USING (basket) JOIN rated AS c USING (basket)
    WHERE a.product_id < b.product_id AND b.product_id < c.product_id
)
SELECT
    product_a,
    product_b,
    product_c,
    count(*) AS n_baskets,
    n_baskets / total AS support,
    support / by_chance AS lift
FROM subsets
GROUP BY product_a, product_b, product_c, total, by_chance
HAVING n_baskets >= 2 AND n_baskets * 20000 >= total
