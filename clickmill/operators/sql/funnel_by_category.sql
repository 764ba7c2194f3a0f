SELECT *, ${conversion_rates}
FROM (SELECT category_l1, ${funnel_totals} FROM (${categorised_filter}) GROUP BY category_l1)
