WITH events AS (
    SELECT event_type,
           coalesce(date_diff('second', ts, max(ts) OVER (
               ORDER BY epoch_us(appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )), 0) AS lateness
    FROM {{windowed_events}}
)
SELECT allowance_seconds, count(*) FILTER (lateness > allowance_seconds) AS late_events,
       count(*) FILTER (lateness > allowance_seconds AND event_type = 'purchase') AS late_purchases,
       100 * late_events / nullif(count(lateness), 0) AS late_pct
FROM (SELECT unnest([0, 2, 10, 60, 600, 3600]) AS allowance_seconds) LEFT JOIN events ON true
GROUP BY allowance_seconds
