SELECT * FROM bronze_events
