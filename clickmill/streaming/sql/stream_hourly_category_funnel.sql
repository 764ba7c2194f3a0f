SELECT
    date_trunc('hour', ts) AS window_start,
    date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
    category_l1,
    ${funnel_totals}
FROM (${timed_events})
WHERE category_l1 IS NOT NULL
GROUP BY ALL
