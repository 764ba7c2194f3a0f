SELECT * EXCLUDE (file_id, line_no, n_fields)
FROM (${csv_scan})
WHERE try_cast(regexp_extract(user_id, '\A *([+-]?\d+) *\z', 1) AS BIGINT) % 70 = 0
