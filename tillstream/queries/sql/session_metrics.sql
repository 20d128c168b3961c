SELECT count(DISTINCT nullif(user_id, '')) AS users,
       count(DISTINCT nullif(user_session, '')) AS sessions,
       (200 * sessions + users) // nullif(2 * users, 0) / 100 AS sessions_per_user,
       (200 * count(nullif(user_session, '')) + sessions) // nullif(2 * sessions, 0) / 100
           AS events_per_session,
       count(DISTINCT nullif(user_session, '')) FILTER (event_type = 'purchase') AS purchase_sessions,
       (20000 * purchase_sessions + sessions) // nullif(2 * sessions, 0) / 100 AS purchase_session_pct
FROM shop_events
