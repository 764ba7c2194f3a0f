-- The stage counts and revenue of a group.
count(*) FILTER (event_type = 'view') AS views,
count(*) FILTER (event_type = 'cart') AS carts,
count(*) FILTER (event_type = 'purchase') AS purchases,
${summed_purchases} AS revenue
