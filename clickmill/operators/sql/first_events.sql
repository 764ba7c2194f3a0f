SELECT * FROM export_rows ORDER BY row_no LIMIT 10000
