SELECT
    70 AS sample_mod,
    (SELECT count(*) FROM export_rows) AS rows_read,
    count(*) AS rows_kept,
    first(event_time ORDER BY row_no) AS first_time,
    last(event_time ORDER BY row_no) AS last_time
FROM (${user_sample})
