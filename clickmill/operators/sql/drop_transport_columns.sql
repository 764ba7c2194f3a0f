SELECT * EXCLUDE (kafka_partition, kafka_offset, ingested_at) FROM bronze_events
