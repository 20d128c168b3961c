WITH events AS {{csv_events}}
SELECT * FROM {{profile_of_events}}
