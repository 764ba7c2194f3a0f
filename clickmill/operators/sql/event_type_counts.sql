SELECT
    event_type,
    count(*) AS n_events,
    coalesce(event_type IN ('view', 'cart', 'purchase'), false) AS allowed,
    row_number() OVER (ORDER BY count(*) DESC, event_type NULLS LAST)::INTEGER AS place
FROM bronze_events
GROUP BY event_type
