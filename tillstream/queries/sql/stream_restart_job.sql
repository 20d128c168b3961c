SELECT time_bucket(INTERVAL 2 SECOND, appended_at) AS window_start,
       window_start + INTERVAL 2 SECOND AS window_end, brand, event_type, count(*) AS event_count,
       sum(amount) AS revenue, avg(amount) AS avg_price, count(*) AS unique_interactions,
       count(DISTINCT user_id) AS unique_users
FROM {{json_events}} GROUP BY window_start, brand, event_type
