SELECT top_category,
       (row_number() OVER (PARTITION BY top_category
                           ORDER BY purchases DESC, views DESC, product_id))::INT AS place,
       product_id, purchases, views, revenue,
       purchases / sum(purchases) OVER (PARTITION BY top_category) AS purchase_share
FROM (
    SELECT top_category, product_id, {{purchases}} AS purchases, {{views}} AS views,
           {{revenue}} AS revenue
    FROM {{history}} WHERE product_id <> '' AND top_category IS NOT NULL
    GROUP BY top_category, product_id
)
WHERE purchases > 0 QUALIFY place <= 5
