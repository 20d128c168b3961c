WITH spans AS (
    SELECT user_id, ts, count(*) OVER span AS events,
           count(*) FILTER (event_type = 'purchase') OVER span AS purchases
    FROM {{history}} WHERE user_id <> '' AND ts IS NOT NULL
    WINDOW span AS (PARTITION BY user_id ORDER BY ts
                    RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING)
)
SELECT user_id, count(*) AS event_count, max(events) AS peak_events,
       first(ts ORDER BY events DESC, ts) AS peak_start, max(purchases) AS peak_purchases
FROM spans GROUP BY user_id HAVING peak_events >= 20 OR peak_purchases >= 8
