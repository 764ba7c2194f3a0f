SELECT
    event_date,
    count(*) FILTER (layer = 'landed') AS landed_rows,
    count(*) FILTER (layer = 'clean') AS clean_events,
    count(*) FILTER (layer = 'stored') AS silver_rows,
    silver_rows AS gold_events,
    silver_rows = clean_events AS balanced
FROM (
    SELECT event_date, 'landed' AS layer FROM bronze_events
    UNION ALL
    SELECT event_date, 'clean' FROM (${cleaned_events})
    UNION ALL
    SELECT event_date, 'stored' FROM (${cleaned_early_events})
)
GROUP BY event_date
