WITH split AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
            lambda field: CASE
                WHEN field LIKE '"%'
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                    || regexp_extract(field, '^"((?:[^"]|"")*)"?(.*)', 2)
                ELSE field
            END
        ) AS fields
    FROM export_lines
)
SELECT
    line.file_id,
    line.line_no,
    nullif(line.fields[list_position(header.fields, 'event_time')], '') AS event_time,
    nullif(line.fields[list_position(header.fields, 'event_type')], '') AS event_type,
    nullif(line.fields[list_position(header.fields, 'product_id')], '') AS product_id,
    nullif(line.fields[list_position(header.fields, 'category_id')], '') AS category_id,
    nullif(line.fields[list_position(header.fields, 'category_code')], '') AS category_code,
    nullif(line.fields[list_position(header.fields, 'brand')], '') AS brand,
    nullif(line.fields[list_position(header.fields, 'price')], '') AS price,
    nullif(line.fields[list_position(header.fields, 'user_id')], '') AS user_id,
    nullif(line.fields[list_position(header.fields, 'user_session')], '') AS user_session,
    len(line.fields)::INTEGER AS n_fields
FROM split AS line
LEFT JOIN (FROM split WHERE line_no = 1) AS header USING (file_id)
WHERE line.line_no > 1 AND line.line_text <> '' AND line.line_text IS DISTINCT FROM header.line_text
