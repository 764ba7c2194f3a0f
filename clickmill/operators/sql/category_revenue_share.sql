SELECT
    category_l1,
    revenue,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS share_pct,
    100 * revenue / nullif((SELECT ${summed_purchases} FROM silver_events), 0) AS share_of_all_pct
FROM (${funnel_by_category})
