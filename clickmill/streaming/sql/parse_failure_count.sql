SELECT count(*) AS n_failures FROM (${decoded_messages}) WHERE event_ts IS NULL
