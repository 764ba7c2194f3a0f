SELECT * FROM (${quality_report}) WHERE check_name = 'funnel_revenue_nonnegative'
