count(*) FILTER (event_type = 'view')
