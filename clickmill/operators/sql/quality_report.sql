WITH priced AS (
    SELECT *, CASE WHEN event_type = 'purchase' THEN price ELSE 0 END AS earned FROM silver_staged
),
daily AS (
    SELECT
        count(DISTINCT user_id) AS users,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        sum(earned) AS revenue
    FROM priced
    GROUP BY event_date
),
funnel AS (SELECT sum(earned) AS revenue FROM priced WHERE category_l1 IS NOT NULL GROUP BY category_l1),
findings (check_name, layer, observed) AS (
    SELECT 'silver_has_rows', 'silver', count(*) FROM priced
    UNION ALL SELECT 'user_not_null', 'silver', count(*) FROM priced WHERE user_id IS NULL
    UNION ALL SELECT 'product_not_null', 'silver', count(*) FROM priced WHERE product_id IS NULL
    UNION ALL SELECT 'price_positive', 'silver', count(*) FROM priced WHERE price <= 0
    UNION ALL SELECT 'event_type_allowed', 'silver', count(*) FROM priced
        WHERE event_type NOT IN ('view', 'cart', 'purchase')
    UNION ALL SELECT 'no_duplicates', 'silver', count(*) FROM (${duplicate_groups})
    UNION ALL SELECT 'date_in_range', 'silver', count(*) FROM priced
        WHERE event_date NOT BETWEEN DATE '2019-10-01' AND DATE '2019-10-31'
    UNION ALL SELECT 'daily_day_count', 'gold', count(*) FROM daily
    UNION ALL SELECT 'daily_revenue_nonnegative', 'gold', count(*) FROM daily WHERE revenue < 0
    UNION ALL SELECT 'daily_users_positive', 'gold', count(*) FROM daily WHERE users <= 0
    UNION ALL SELECT 'funnel_has_rows', 'gold', count(*) FROM funnel
    UNION ALL SELECT 'funnel_revenue_nonnegative', 'gold', count(*) FROM funnel WHERE revenue < 0
    UNION ALL SELECT 'purchases_reconcile', 'cross_layer',
        sum(purchases)::BIGINT - (SELECT count(*) FROM priced WHERE event_type = 'purchase') FROM daily
)
SELECT
    *,
    CASE
        WHEN check_name LIKE '%has_rows' THEN observed > 0
        WHEN check_name = 'daily_day_count' THEN observed = 31
        ELSE observed IS NOT DISTINCT FROM 0
    END AS passed
FROM findings
