SELECT * FROM (${quality_report}) WHERE check_name = 'funnel_has_rows'
