WITH events AS (SELECT * FROM shop_events)
SELECT * FROM {{profile_of_events}}
