SELECT * EXCLUDE (kafka_partition, kafka_offset, event_ts, event_date) FROM (${decoded_messages})
