SELECT brand, count(*) AS cart_count, avg(amount) AS avg_price, sum(amount) AS potential_revenue
FROM {{history}} WHERE event_type = 'cart' GROUP BY brand
