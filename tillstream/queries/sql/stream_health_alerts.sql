WITH messages AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, appended_at) AS delivery_start,
           max(ts) OVER (ORDER BY floor(epoch(appended_at) / 1800)
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM {{decoded_messages}}
),
tallies AS (
    SELECT delivery_start, count(*) AS messages,
           unnest(['undecodable', 'untimed', 'dropped', 'future', 'slow', 'idle']) AS rule,
           unnest([
               count(*) FILTER (NOT decodable),
               count(*) FILTER (decodable AND ts IS NULL),
               count(*) FILTER (time_bucket(INTERVAL 2 SECOND, ts) + INTERVAL 12 SECOND <= latest),
               count(*) FILTER (ts > appended_at + INTERVAL 10 SECOND),
               count(*) FILTER (appended_at > sent + INTERVAL 2 SECOND),
               30 - count(DISTINCT minute(appended_at))
           ]) AS failed
    FROM messages GROUP BY delivery_start
),
verdicts AS (
    SELECT *, if(rule = 'idle', failed > 0, failed * 20 >= messages) AS breached FROM tallies
)
SELECT delivery_start, rule, if(rule = 'idle', 30, messages) AS checked, failed,
       CASE WHEN lag(breached) OVER (PARTITION BY rule ORDER BY delivery_start)
            THEN if(breached, 'firing', 'cleared') ELSE if(breached, 'raised', 'ok') END AS state
FROM verdicts
