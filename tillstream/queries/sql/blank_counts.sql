WITH events AS (SELECT * FROM shop_events)
SELECT column_name, blank_count FROM {{profile_of_events}} WHERE data_type = 'string'
