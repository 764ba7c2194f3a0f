SELECT *, ${stated_time} AS event_ts, event_ts::DATE AS event_date
FROM (
    SELECT
        any_value(as_text) FILTER (field_name = 'event_time') AS event_time,
        any_value(as_text) FILTER (field_name = 'event_type') AS event_type,
        any_value(as_integer) FILTER (field_name = 'product_id') AS product_id,
        any_value(as_integer) FILTER (field_name = 'category_id') AS category_id,
        any_value(as_text) FILTER (field_name = 'category_code') AS category_code,
        any_value(as_text) FILTER (field_name = 'brand') AS brand,
        any_value(as_number) FILTER (field_name = 'price') AS price,
        any_value(as_integer) FILTER (field_name = 'user_id') AS user_id,
        any_value(as_text) FILTER (field_name = 'user_session') AS user_session,
        any_value(as_text) FILTER (field_name = 'ingested_at') AS ingested_at,
        msg_partition AS kafka_partition,
        msg_offset AS kafka_offset
    FROM event_messages
    LEFT JOIN (${payload_fields}) USING (msg_partition, msg_offset)
    GROUP BY msg_partition, msg_offset
)
