SELECT brand, count(*) AS purchase_count, avg(amount) AS avg_order_value, sum(amount) AS total_revenue
FROM {{history}} WHERE event_type = 'purchase' GROUP BY brand
