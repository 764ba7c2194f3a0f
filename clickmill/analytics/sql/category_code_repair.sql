WITH usual AS (
    SELECT category_id, category_code AS usual_code
    FROM silver_events
    WHERE category_code <> ''
    GROUP BY category_id, category_code
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_code) = 1
),
filled AS (
    SELECT
        *,
        coalesce(nullif(category_code, ''), usual_code) AS code,
        nullif(category_code, '') IS NULL AND usual_code IS NOT NULL AS repaired
    FROM silver_events LEFT JOIN usual USING (category_id)
)
SELECT
    string_split(code, '.')[1] AS category_l1,
    count(*) AS n_events,
    count(*) FILTER (repaired) AS n_repaired,
    ${summed_purchases} AS revenue,
    coalesce(sum(price) FILTER (repaired AND event_type = 'purchase'), 0) AS repaired_revenue
FROM filled
GROUP BY 1
