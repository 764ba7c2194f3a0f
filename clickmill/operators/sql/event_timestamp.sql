SELECT kafka_partition, kafka_offset, event_time, ${stated_time} AS event_ts FROM bronze_events
