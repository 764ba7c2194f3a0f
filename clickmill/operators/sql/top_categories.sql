SELECT * FROM (${funnel_by_category}) ORDER BY revenue DESC, category_l1 LIMIT 30
