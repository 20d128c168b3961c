SELECT (20000 * count(DISTINCT user_session) + count(*)) // nullif(2 * count(*), 0) / 100
           AS session_uniqueness_pct,
       (20000 * count(DISTINCT user_id) + count(*)) // nullif(2 * count(*), 0) / 100
           AS user_uniqueness_pct
FROM shop_events
