SELECT bucket, strftime(bucket, '%H:%M:%S') AS time_label, views, carts, purchases,
       (sum(views) OVER ())::BIGINT AS total_views, (sum(carts) OVER ())::BIGINT AS total_carts,
       (sum(purchases) OVER ())::BIGINT AS total_purchases
FROM (SELECT * FROM {{second_counts}} ORDER BY bucket DESC LIMIT 100)
