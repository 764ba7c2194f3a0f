WITH by_run AS (
    SELECT
        *,
        unnest([1, 2, 3]) AS run_no,
        CASE WHEN epoch_us(msg_timestamp) < epoch_us(TIMESTAMP '2019-10-16') THEN 1 ELSE 3 END AS landed_in
    FROM event_messages
)
SELECT
    run_no,
    msg_partition AS kafka_partition,
    count(*) FILTER (landed_in <= run_no) AS n_rows,
    count(DISTINCT msg_offset) FILTER (landed_in <= run_no) AS n_offsets,
    count(*) FILTER (landed_in = run_no) AS rows_added,
    max(msg_offset) FILTER (landed_in <= run_no) AS last_offset
FROM by_run
GROUP BY ALL
