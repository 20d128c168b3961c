SELECT coalesce(sum(views), 0)::BIGINT AS total_views, coalesce(sum(carts), 0)::BIGINT AS total_carts,
       coalesce(sum(purchases), 0)::BIGINT AS total_purchases
FROM (SELECT * FROM {{second_counts}} ORDER BY bucket DESC LIMIT 100)
