WITH events AS (SELECT * FROM shop_events)
SELECT column_name, distinct_count, distinct_pct FROM {{profile_of_events}}
