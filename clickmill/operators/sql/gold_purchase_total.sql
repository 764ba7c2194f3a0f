SELECT sum(purchases)::BIGINT AS purchases FROM (${daily_metrics})
