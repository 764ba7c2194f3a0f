SELECT
    user_id, user_session, product_id, event_time, event_type,
    price, event_date, kafka_partition, kafka_offset,
    CASE
        WHEN ingested_at < '2019-10-25' THEN 'kept'
        WHEN bool_or(ingested_at < '2019-10-25') OVER copies THEN 'replaced'
        ELSE 'inserted'
    END AS outcome
FROM bronze_events
WHERE ${valid_row}
WINDOW copies AS (PARTITION BY user_id, user_session, product_id, event_time, event_type)
QUALIFY row_number() OVER (copies ORDER BY kafka_partition, kafka_offset) = 1
