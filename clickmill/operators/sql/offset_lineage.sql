SELECT user_id, user_session, product_id, event_time, event_type, kafka_partition, kafka_offset
FROM (${decoded_messages})
