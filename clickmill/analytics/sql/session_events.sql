SELECT * FROM (${timed_events}) WHERE user_session IS NOT NULL
