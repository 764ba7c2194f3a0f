SELECT nullif(COLUMNS(* EXCLUDE (row_no)), '') AS "\0" FROM export_rows
