-- The timed events, each with the number of its visit.
SELECT *, count(*) FILTER (starts_visit) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no
FROM (
    SELECT *, coalesce(epoch(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) >= 1800, true) AS starts_visit
    FROM (${timed_events})
)
