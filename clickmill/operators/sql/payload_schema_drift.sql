SELECT
    field_name,
    CASE
        WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN value_type = 'VARCHAR' THEN 'string'
        ELSE lower(value_type)
    END AS json_type,
    count(*) AS n_messages,
    min(msg_timestamp) AS first_seen,
    max(msg_timestamp) AS last_seen,
    field_name IN (
        'event_time', 'event_type', 'product_id', 'category_id', 'category_code',
        'brand', 'price', 'user_id', 'user_session', 'ingested_at'
    ) AS declared
FROM (${payload_fields})
GROUP BY ALL
