SELECT * FROM (${quality_report}) WHERE check_name = 'product_not_null'
