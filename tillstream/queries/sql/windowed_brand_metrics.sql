SELECT window_start, window_end, brand, event_type, count(*) AS event_count, sum(amount) AS revenue,
       avg(amount) AS avg_price, count(*) AS unique_interactions
FROM {{windowed_events}} GROUP BY ALL
