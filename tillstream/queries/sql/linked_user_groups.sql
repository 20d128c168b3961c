WITH RECURSIVE uses AS (SELECT DISTINCT user_id, user_session FROM shop_events WHERE user_id <> ''),
links AS (
    SELECT DISTINCT user_id AS a, min(user_id) OVER (PARTITION BY user_session) AS b
    FROM uses WHERE user_session <> ''
), reached AS (
    SELECT user_id, user_id AS origin FROM uses WHERE user_id NOT IN (SELECT a FROM links WHERE a > b)
    UNION
    SELECT b, origin
    FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON user_id = a
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id
