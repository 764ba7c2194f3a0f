SELECT
    user_id,
    count(*) AS n_events,
    count(DISTINCT kafka_partition) AS n_partitions,
    count(*) FILTER (setback > 0) AS n_out_of_order,
    coalesce(max(setback) // 1000000, 0) AS max_setback_seconds
FROM (
    SELECT
        *,
        max(epoch_us(event_ts)) OVER (PARTITION BY user_id, kafka_partition ORDER BY kafka_offset)
            - epoch_us(event_ts) AS setback
    FROM bronze_events
    WHERE user_id IS NOT NULL
)
GROUP BY user_id
HAVING n_partitions > 1 OR n_out_of_order > 0
