WITH events AS (SELECT * FROM shop_events)
SELECT column_name, null_count FROM {{profile_of_events}}
