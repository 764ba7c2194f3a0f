-- The exact sum of a group's purchase prices.
coalesce(sum(price::DECIMAL(38, 9)) FILTER (event_type = 'purchase'), 0)::DOUBLE
