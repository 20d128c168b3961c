count(*) FILTER (event_type = 'purchase')
