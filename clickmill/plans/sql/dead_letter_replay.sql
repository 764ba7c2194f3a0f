WITH letters AS (FROM (${message_dead_letters}) WHERE reason = 'bad_field'),
given AS (
    SELECT
        dense_rank() OVER (ORDER BY msg_partition, msg_offset) AS row_no,
        field_name,
        CASE
            WHEN field_name LIKE '%_id' AND value_type <> 'VARCHAR' THEN as_integer::VARCHAR
            ELSE as_text
        END AS written
    FROM (${payload_fields}) SEMI JOIN letters USING (msg_partition, msg_offset)
    WHERE value_type <> 'NULL'
),
export_rows AS (
    PIVOT given
    ON field_name IN (
        'event_time', 'event_type', 'product_id', 'category_id', 'category_code',
        'brand', 'price', 'user_id', 'user_session'
    )
    USING any_value(written)
    GROUP BY row_no
),
typed AS (${typed_events}),
beyond_repair AS (
    FROM given JOIN typed USING (row_no)
    WHERE field_name = 'product_id' AND product_id IS NULL
        OR field_name = 'category_id' AND category_id IS NULL
        OR field_name = 'user_id' AND user_id IS NULL
        OR field_name = 'price' AND price IS NULL
)
SELECT * REPLACE (row_number() OVER (ORDER BY row_no) AS row_no)
FROM typed ANTI JOIN beyond_repair USING (row_no)
