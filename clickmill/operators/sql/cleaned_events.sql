SELECT DISTINCT ON (user_id, user_session, product_id, event_time, event_type)
    * EXCLUDE (kafka_partition, kafka_offset, ingested_at),
    string_split(category_code, '.')[1] AS category_l1,
    string_split(category_code, '.')[2] AS category_l2,
    string_split(category_code, '.')[3] AS category_l3
FROM bronze_events
WHERE ${valid_row}
ORDER BY kafka_partition, kafka_offset
