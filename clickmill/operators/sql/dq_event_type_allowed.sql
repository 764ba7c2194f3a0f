SELECT * FROM (${quality_report}) WHERE check_name = 'event_type_allowed'
