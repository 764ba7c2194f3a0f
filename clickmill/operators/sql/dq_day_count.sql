SELECT * FROM (${quality_report}) WHERE check_name = 'daily_day_count'
