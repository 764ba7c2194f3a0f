-- Both rates, rounded half up to two places in integer arithmetic.
((20000 * carts + views) // nullif(2 * views, 0)) / 100 AS view_to_cart_rate,
((20000 * purchases + carts) // nullif(2 * carts, 0)) / 100 AS cart_to_purchase_rate
