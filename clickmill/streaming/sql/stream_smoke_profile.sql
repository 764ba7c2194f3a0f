SELECT event_type, count(*) AS n_events, count(*) FILTER (event_ts IS NULL) AS n_time_failures
FROM (${decoded_messages})
GROUP BY event_type
