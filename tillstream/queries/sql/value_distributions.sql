SELECT *, 100 * event_count / (SELECT count(*) FROM shop_events) AS percentage
FROM (
    SELECT 'event_type' AS dimension, event_type AS label, count(*) AS event_count
    FROM shop_events GROUP BY event_type
    UNION ALL
    SELECT 'brand', brand, count(*) FROM shop_events GROUP BY brand
    UNION ALL
    (SELECT 'top_category', top_category, count(*) FROM {{history}} WHERE top_category IS NOT NULL
     GROUP BY top_category ORDER BY count(*) DESC, top_category LIMIT 10)
)
