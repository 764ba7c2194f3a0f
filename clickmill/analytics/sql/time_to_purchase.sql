WITH firsts AS (
    SELECT
        first(category_l1 ORDER BY ts, category_l1 NULLS LAST) FILTER (event_type = 'purchase') AS category_l1,
        floor(epoch(min(ts) FILTER (event_type = 'purchase') - min(ts) FILTER (event_type = 'view')))::BIGINT AS delay
    FROM (${timed_events})
    GROUP BY user_id, product_id
)
SELECT
    category_l1,
    count(*) AS conversions,
    avg(delay) AS mean_seconds,
    list_sort(list(delay))[(50 * count(*) + 99) // 100] AS p50_seconds,
    list_sort(list(delay))[(90 * count(*) + 99) // 100] AS p90_seconds
FROM firsts
WHERE delay >= 0
GROUP BY category_l1
