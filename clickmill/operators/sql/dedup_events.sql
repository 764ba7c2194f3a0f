SELECT DISTINCT ON (user_id, user_session, product_id, event_time, event_type) *
FROM bronze_events
ORDER BY kafka_partition, kafka_offset
