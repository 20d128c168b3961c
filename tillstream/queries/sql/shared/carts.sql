count(*) FILTER (event_type = 'cart')
