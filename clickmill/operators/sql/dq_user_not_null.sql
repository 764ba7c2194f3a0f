SELECT * FROM (${quality_report}) WHERE check_name = 'user_not_null'
