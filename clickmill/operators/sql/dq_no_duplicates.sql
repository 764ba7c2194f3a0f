SELECT * FROM (${quality_report}) WHERE check_name = 'no_duplicates'
