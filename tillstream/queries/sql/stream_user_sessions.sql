WITH paused AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY user_id ORDER BY ts), ts) AS pause
    FROM {{windowed_events}} WHERE user_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM paused
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS event_count,
       {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases, {{revenue}} AS revenue
FROM numbered GROUP BY user_id, visit
