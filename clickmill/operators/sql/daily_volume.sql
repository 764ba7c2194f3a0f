SELECT event_date, count(*) AS n_events FROM bronze_events GROUP BY event_date
