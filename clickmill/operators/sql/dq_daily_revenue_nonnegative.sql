SELECT * FROM (${quality_report}) WHERE check_name = 'daily_revenue_nonnegative'
