WITH seen AS (
    SELECT DISTINCT user_id, product_id, event_type, ts FROM {{json_events}}
    WHERE user_id <> '' AND product_id <> '' AND ts NOT NULL
),
suspect AS (
    SELECT user_id, ts, 'scraping' AS pattern, 20 AS needed FROM seen WHERE event_type = 'view'
    UNION ALL
    SELECT user_id, ts, 'blind_buying', 4 FROM seen AS p
    WHERE event_type = 'purchase' AND NOT EXISTS (
        FROM seen AS b
        WHERE (b.user_id, b.product_id) = (p.user_id, p.product_id)
          AND b.event_type IN ('view', 'cart') AND b.ts BETWEEN p.ts - INTERVAL 1800 SECOND AND p.ts
    )
),
instants AS (
    SELECT DISTINCT user_id, pattern, ts FROM suspect
    QUALIFY count(*) OVER (PARTITION BY user_id, pattern ORDER BY ts
                           RANGE BETWEEN INTERVAL 59 SECOND PRECEDING AND CURRENT ROW) >= needed
),
breaks AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id, pattern ORDER BY ts) + INTERVAL 60 SECOND
                  AS is_new
    FROM instants
)
SELECT user_id, pattern, min(ts) AS first_match_at, max(ts) AS last_match_at, count(*) AS matches
FROM (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id, pattern ORDER BY ts) AS episode
    FROM breaks
)
GROUP BY user_id, pattern, episode
