WITH events AS (SELECT * FROM shop_events)
SELECT column_name, completeness_pct FROM {{profile_of_events}}
