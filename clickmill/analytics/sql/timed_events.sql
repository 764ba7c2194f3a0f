-- The cleaned events that have a time, which ts gives on the UTC clock.
SELECT *, make_timestamp(epoch_us(event_ts)) AS ts FROM silver_events WHERE event_ts IS NOT NULL
