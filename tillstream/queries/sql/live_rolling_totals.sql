SELECT *, (sum(views) OVER recent)::BIGINT AS total_views,
       (sum(carts) OVER recent)::BIGINT AS total_carts,
       (sum(purchases) OVER recent)::BIGINT AS total_purchases,
       (sum(views) OVER ever)::BIGINT AS cumulative_views,
       (sum(carts) OVER ever)::BIGINT AS cumulative_carts,
       (sum(purchases) OVER ever)::BIGINT AS cumulative_purchases
FROM {{second_counts}}
WINDOW recent AS (ORDER BY bucket ROWS 99 PRECEDING), ever AS (ORDER BY bucket)
