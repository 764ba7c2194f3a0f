SELECT
    count(*) AS sent,
    arg_max(event_time, row_no) FILTER ((${stated_time}) IS NOT NULL) AS last_event_time
FROM export_rows
