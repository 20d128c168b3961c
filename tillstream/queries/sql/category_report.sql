SELECT top_category, count(*) AS event_count,
       {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases
FROM {{history}} WHERE top_category IS NOT NULL
GROUP BY top_category ORDER BY event_count DESC, top_category LIMIT 10
