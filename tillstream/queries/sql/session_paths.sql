WITH steps AS (
    SELECT user_session, ts, event_type,
           list_position(['view', 'cart', 'purchase'], event_type) AS step
    FROM {{history}} WHERE user_session <> '' AND ts IS NOT NULL AND step IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT * FROM steps
    QUALIFY step IS DISTINCT FROM lag(step) OVER (PARTITION BY user_session ORDER BY ts, step)
)
SELECT journey, step_count, count(*) AS sessions,
       100 * count(*) / sum(count(*)) OVER () AS session_pct
FROM (
    SELECT string_agg(event_type, '>' ORDER BY ts, step) AS journey, count(*)::INT AS step_count
    FROM runs GROUP BY user_session
)
GROUP BY journey, step_count
