SELECT * FROM (${quality_report}) WHERE check_name = 'daily_users_positive'
