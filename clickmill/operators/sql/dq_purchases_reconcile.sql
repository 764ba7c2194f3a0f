SELECT * FROM (${quality_report}) WHERE check_name = 'purchases_reconcile'
