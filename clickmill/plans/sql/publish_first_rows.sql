SELECT
    row_no,
    row_number() OVER (ORDER BY row_no) AS send_no,
    coalesce(user_id, '') AS msg_key,
    nullif(event_time, '') AS event_time,
    nullif(event_type, '') AS event_type
FROM (${first_events})
