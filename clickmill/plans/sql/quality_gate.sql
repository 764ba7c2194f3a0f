SELECT
    candidate,
    count(*) AS n_checks,
    count(*) FILTER (NOT passed) AS n_failed,
    coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT passed), '') AS failed_checks,
    bool_and(passed) AS passed
FROM (
    SELECT 'silver_staged' AS candidate, * FROM (${quality_report})
    UNION ALL
    (WITH silver_staged AS (FROM silver_events) SELECT 'silver_events', * FROM (${quality_report}))
)
GROUP BY candidate
