WITH steps AS (
    SELECT *, row_number() OVER in_order AS step_no, event_type IS DISTINCT FROM lag(event_type) OVER in_order AS turns
    FROM (${session_events})
    WINDOW in_order AS (
        PARTITION BY user_id, user_session
        ORDER BY ts, list_position(['view', 'cart', 'purchase'], event_type)
    )
)
SELECT path, n_steps, count(*) AS n_sessions, sum(n)::BIGINT AS n_events
FROM (
    SELECT
        string_agg(event_type, '>' ORDER BY step_no) FILTER (turns) AS path,
        (count(*) FILTER (turns))::INTEGER AS n_steps,
        count(*) AS n
    FROM steps
    GROUP BY user_id, user_session
)
GROUP BY path, n_steps
