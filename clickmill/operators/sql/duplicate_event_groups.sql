SELECT
    user_id, user_session, product_id, event_time, event_type,
    count(*) AS n_copies,
    count(DISTINCT kafka_partition) AS n_partitions,
    count(DISTINCT price) AS n_prices
FROM bronze_events
GROUP BY ALL
HAVING n_copies > 1
