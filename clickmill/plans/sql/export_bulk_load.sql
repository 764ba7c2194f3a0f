WITH export_rows AS (SELECT row_number() OVER (ORDER BY file_id, line_no) AS row_no, * FROM (${csv_scan}))
SELECT file_id, line_no, typed.* EXCLUDE (row_no), (${stated_time})::DATE AS event_date, n_fields
FROM (${typed_events}) AS typed
JOIN (SELECT row_no, file_id, line_no, n_fields FROM export_rows) USING (row_no)
