SELECT top_category, count(*) AS count FROM {{history}} WHERE top_category IS NOT NULL
GROUP BY top_category ORDER BY count(*) DESC, top_category LIMIT 10
