SELECT * FROM (${quality_report}) WHERE check_name = 'date_in_range'
