SELECT *, ${conversion_rates}
FROM (
    SELECT
        (3 - bit_count(grouping(category_l1, category_l2, category_l3)))::INTEGER AS depth,
        category_l1,
        category_l2,
        category_l3,
        count(DISTINCT user_id) AS unique_users,
        ${funnel_totals}
    FROM (${categorised_filter})
    GROUP BY ROLLUP (category_l1, category_l2, category_l3)
    HAVING count(*) > 0
)
WHERE depth = list_count([category_l1, category_l2, category_l3])
