WITH findings AS (
    SELECT
        msg_partition,
        msg_offset,
        bool_or(
            field_name IN ('product_id', 'category_id', 'user_id') AND as_integer IS NULL
            OR field_name = 'price' AND as_number IS NULL
        ) AS has_bad_field,
        any_value(as_text) FILTER (field_name = 'event_time') AS event_time
    FROM (${payload_fields})
    WHERE value_type <> 'NULL'
    GROUP BY ALL
)
SELECT
    msg_partition,
    msg_offset,
    msg_key,
    msg_value,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'malformed'
        WHEN has_bad_field THEN 'bad_field'
        WHEN (${stated_time}) IS NULL THEN 'bad_time'
    END AS reason
FROM (${json_payloads})
LEFT JOIN findings USING (msg_partition, msg_offset)
WHERE reason IS NOT NULL
