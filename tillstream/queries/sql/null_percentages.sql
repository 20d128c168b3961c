WITH events AS (SELECT * FROM shop_events)
SELECT column_name, null_pct FROM {{profile_of_events}}
