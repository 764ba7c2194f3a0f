SELECT * FROM (${funnel_by_category})
