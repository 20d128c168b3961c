WITH fresh AS {{window_counts}}
SELECT * FROM fresh
UNION ALL
SELECT * FROM stored_event_counts WHERE row_key NOT IN (SELECT row_key FROM fresh)
