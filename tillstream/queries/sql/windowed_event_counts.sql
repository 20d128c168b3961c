SELECT window_start, window_end, event_type, count(*) AS event_count, sum(amount) AS total_value,
       avg(amount) AS avg_price
FROM {{windowed_events}} GROUP BY ALL
