SELECT
    kafka_partition,
    kafka_offset + 1 AS gap_start,
    lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) - 1 AS gap_end,
    gap_end - gap_start + 1 AS n_missing
FROM bronze_events
QUALIFY n_missing > 0
