SELECT grouping(event_date) = 0 AS by_date, grouping(brand) = 0 AS by_brand,
       grouping(top_category) = 0 AS by_category, event_date, brand, top_category,
       count(*) AS event_count,
       {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases,
       {{revenue}} AS revenue, count(DISTINCT nullif(user_id, '')) AS unique_users
FROM (
    SELECT * REPLACE (coalesce(top_category, 'uncategorized') AS top_category), ts::DATE AS event_date
    FROM {{history}} WHERE ts IS NOT NULL
)
GROUP BY CUBE (event_date, brand, top_category) HAVING count(*) > 0
