SELECT {{price_range}} AS price_range, count(*) AS event_count,
       {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases,
       (20000 * event_count + n) // (2 * n) / 100 AS event_share,
       {{view_to_cart_rate}} AS view_to_cart_rate,
       {{view_to_purchase_rate}} AS view_to_purchase_rate,
       {{revenue}} AS revenue, avg(amount) FILTER (event_type = 'purchase') AS avg_order_value
FROM (SELECT *, count(*) OVER () AS n FROM {{history}})
GROUP BY price_range, n
