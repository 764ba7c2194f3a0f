SELECT * EXCLUDE (event_ts), event_ts::DATE AS event_date FROM (${event_timestamp})
