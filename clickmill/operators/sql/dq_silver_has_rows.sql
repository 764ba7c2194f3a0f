SELECT * FROM (${quality_report}) WHERE check_name = 'silver_has_rows'
