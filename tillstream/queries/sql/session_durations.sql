SELECT user_session, count(*) AS event_count, min(ts) AS started_at, max(ts) AS ended_at,
       date_diff('second', started_at, ended_at) AS duration_seconds, {{purchases}} > 0 AS purchased,
       min(date_diff('second', first_view, ts)) FILTER (event_type = 'purchase' AND ts >= first_view)
           AS seconds_to_purchase
FROM (
    SELECT *, min(ts) FILTER (event_type = 'view') OVER (PARTITION BY user_session) AS first_view
    FROM {{history}} WHERE user_session <> '' AND ts IS NOT NULL
)
GROUP BY user_session
