SELECT brand, (row_number() OVER (ORDER BY views DESC, brand))::INT AS place, views, carts, purchases
FROM {{brand_funnel}} WHERE brand <> '' QUALIFY place <= 10
