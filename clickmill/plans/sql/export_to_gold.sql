WITH bronze_events AS (
    SELECT *, file_id AS kafka_partition, line_no AS kafka_offset, NULL AS ingested_at
    FROM (${export_bulk_load})
    WHERE user_id % 75 = 0
),
silver_events AS (${cleaned_events})
SELECT * FROM (${daily_metrics})
