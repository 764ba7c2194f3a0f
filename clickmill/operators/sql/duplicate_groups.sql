SELECT user_id, user_session, product_id, event_time, event_type, count(*) AS n_copies
FROM silver_staged
GROUP BY ALL
HAVING n_copies > 1
