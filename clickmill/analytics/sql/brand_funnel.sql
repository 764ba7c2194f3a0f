SELECT
    *,
    ${conversion_rates},
    100 * revenue / nullif(sum(revenue) OVER (PARTITION BY category_l1), 0) AS share_pct
FROM (SELECT category_l1, brand, ${funnel_totals} FROM (${categorised_filter}) GROUP BY ALL)
