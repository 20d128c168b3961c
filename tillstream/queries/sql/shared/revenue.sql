coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)
