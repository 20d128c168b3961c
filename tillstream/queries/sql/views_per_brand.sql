SELECT brand, count(*) AS view_count, avg(amount) AS avg_price, sum(amount) AS total_value
FROM {{history}} WHERE event_type = 'view' GROUP BY brand
