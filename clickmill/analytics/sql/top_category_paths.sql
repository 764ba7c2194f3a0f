SELECT row_number() OVER (ORDER BY revenue DESC, category_code)::INTEGER AS place, *
FROM (SELECT category_code, ${funnel_totals} FROM silver_events WHERE category_code IS NOT NULL GROUP BY ALL)
QUALIFY place <= 30
