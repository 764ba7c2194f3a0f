WITH RECURSIVE holdings AS (SELECT DISTINCT user_id, user_session FROM silver_events WHERE user_session <> ''),
links AS (
    SELECT DISTINCT one.user_id, other.user_id AS neighbour
    FROM holdings AS one JOIN holdings AS other USING (user_session)
),
reachable (user_id, member) AS (
    SELECT DISTINCT user_id, user_id FROM silver_events
    UNION
    SELECT reachable.user_id, neighbour FROM reachable JOIN links ON links.user_id = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
