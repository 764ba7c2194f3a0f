SELECT count(*) AS n_rows FROM bronze_events
