SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY row_no) AS key_no
FROM (SELECT row_no, coalesce(user_id, '') AS msg_key FROM export_rows)
