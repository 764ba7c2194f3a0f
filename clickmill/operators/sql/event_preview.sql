SELECT * FROM bronze_events ORDER BY kafka_partition, kafka_offset LIMIT 5
