SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       sum(amount) AS total_value
FROM {{history}} GROUP BY event_type
