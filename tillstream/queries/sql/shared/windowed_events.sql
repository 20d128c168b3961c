-- The timed events of the topic with their 2-second window.
SELECT *, time_bucket(INTERVAL 2 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 2 SECOND, ts) + INTERVAL 2 SECOND AS window_end
FROM {{json_events}}
WHERE ts IS NOT NULL
