WITH minutes AS (
    SELECT date_trunc('minute', appended_at) AS minute_start, count(*) AS event_count
    FROM {{json_events}} GROUP BY minute_start
), compared AS (
    SELECT *, CASE WHEN minute_start >= min(minute_start) OVER () + INTERVAL 10 MINUTE
                   THEN sum(event_count) OVER (ORDER BY minute_start RANGE INTERVAL 10 MINUTE PRECEDING)
                        - event_count END AS earlier
    FROM minutes
)
SELECT minute_start, event_count, earlier / 10 AS baseline,
       coalesce(event_count >= 10 AND 10 * event_count >= 3 * earlier, false) AS is_spike
FROM compared
