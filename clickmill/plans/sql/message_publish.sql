SELECT coalesce(user_id, '') AS msg_key, count(*) AS n_messages, 1::BIGINT AS n_partitions
FROM export_rows
GROUP BY msg_key
