WITH unique_events AS (
    SELECT
        event_date,
        event_type,
        first(price ORDER BY kafka_partition, kafka_offset) AS price,
        bool_or((${published_micros}) < epoch_us(event_date + INTERVAL 1 DAY)) AS on_time
    FROM bronze_events
    WHERE event_date IS NOT NULL AND ${valid_row}
    GROUP BY event_date, user_id, user_session, product_id, event_time, event_type
)
SELECT
    event_date,
    count(*) FILTER (on_time) AS events_at_close,
    count(*) FILTER (on_time AND event_type = 'purchase') AS purchases_at_close,
    coalesce(sum(price) FILTER (on_time AND event_type = 'purchase'), 0) AS revenue_at_close,
    count(*) AS events_final,
    count(*) FILTER (event_type = 'purchase') AS purchases_final,
    ${summed_purchases} AS revenue_final
FROM unique_events
GROUP BY event_date
HAVING events_at_close < events_final
