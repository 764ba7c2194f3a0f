-- The condition under which a landed row counts as an event.
coalesce(
    user_id IS NOT NULL AND product_id IS NOT NULL
    AND event_type IN ('view', 'cart', 'purchase')
    AND price > 0 AND isfinite(price),
    false
)
