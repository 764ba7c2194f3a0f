SELECT
    user_id,
    visit_no,
    min(ts) AS started_at,
    max(ts) AS ended_at,
    count(*) AS n_events,
    count(DISTINCT user_session) AS n_tokens,
    count(*) FILTER (user_session IS NULL) AS n_untokened,
    floor(epoch(min(ts) - lag(max(ts)) OVER (PARTITION BY user_id ORDER BY visit_no)))::BIGINT AS pause_seconds
FROM (${visit_events})
GROUP BY user_id, visit_no
