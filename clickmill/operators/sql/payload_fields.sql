-- The last value of each top-level field of each message.
SELECT
    msg_partition,
    msg_offset,
    msg_timestamp,
    field.key AS field_name,
    field.type AS value_type,
    field.value ->> '$' AS as_text,
    CASE WHEN value_type IN ('BIGINT', 'UBIGINT') THEN try_cast(as_text AS BIGINT) END AS as_integer,
    CASE WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(as_text AS DOUBLE) END AS as_number
FROM (${json_payloads}), json_each(payload) AS field
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, field.key ORDER BY field.id DESC) = 1
