WITH events AS {{csv_events}},
steps AS (
    SELECT event_type, brand, [count(*), avg(amount), sum(amount)] AS figures
    FROM events GROUP BY event_type, brand
), brands AS (
    SELECT brand, {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases,
           {{revenue}} AS revenue
    FROM events GROUP BY brand
), categories AS (
    SELECT top_category, [count(*), {{views}}, {{carts}}, {{purchases}}] AS figures
    FROM events WHERE top_category IS NOT NULL
    GROUP BY top_category ORDER BY count(*) DESC, top_category LIMIT 10
)
SELECT 'views_per_brand' AS report, brand AS label,
       unnest(['view_count', 'avg_price', 'total_value']) AS metric, unnest(figures) AS metric_value
FROM steps WHERE event_type = 'view'
UNION ALL
SELECT 'cart_per_brand', brand,
       unnest(['cart_count', 'avg_price', 'potential_revenue']), unnest(figures)
FROM steps WHERE event_type = 'cart'
UNION ALL
SELECT 'purchase_per_brand', brand,
       unnest(['purchase_count', 'avg_order_value', 'total_revenue']), unnest(figures)
FROM steps WHERE event_type = 'purchase'
UNION ALL
SELECT 'brand_report', brand,
       unnest(['views', 'carts', 'purchases', 'revenue', 'view_to_cart_rate', 'view_to_purchase_rate']),
       unnest([views, carts, purchases, revenue, {{view_to_cart_rate}}, {{view_to_purchase_rate}}])
FROM brands
UNION ALL
SELECT 'category_report', top_category,
       unnest(['event_count', 'views', 'carts', 'purchases']), unnest(figures)
FROM categories
