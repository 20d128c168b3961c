SELECT brand, count(*) AS batch_events, count(*) - count(amount) AS unsent,
       count(amount) FILTER (ts IS NULL) AS untimed,
       count(amount) FILTER (ts IS NOT NULL) AS stream_events,
       {{revenue}} AS batch_revenue,
       coalesce(sum(amount) FILTER (event_type = 'purchase' AND ts IS NOT NULL), 0) AS stream_revenue
FROM {{csv_events}}
GROUP BY brand
