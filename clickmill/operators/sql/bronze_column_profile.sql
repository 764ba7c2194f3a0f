WITH cells AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (ingested_at, kafka_partition, kafka_offset, event_ts, event_date))::VARCHAR
        FROM bronze_events
    ) ON COLUMNS(*) INTO NAME column_name VALUE cell
),
frequencies AS (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    column_name,
    (SELECT count(*) FROM bronze_events) AS n_rows,
    (SELECT count(*) FROM bronze_events) - coalesce(sum(n), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS n_empty,
    count(cell) AS n_distinct,
    coalesce(max(n), 0) AS top_count
FROM unnest([
    'event_time', 'event_type', 'product_id', 'category_id', 'category_code',
    'brand', 'price', 'user_id', 'user_session'
]) AS fields (column_name)
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
