SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, ${funnel_totals}
FROM (${visit_events})
GROUP BY user_id, visit_no
