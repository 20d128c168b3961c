SELECT top_category, count(*) AS event_count,
       {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases,
       (20000 * event_count + n) // (2 * n) / 100 AS event_share,
       {{view_to_cart_rate}} AS view_to_cart_rate,
       {{view_to_purchase_rate}} AS view_to_purchase_rate
FROM (SELECT *, count(*) OVER () AS n FROM {{history}})
WHERE top_category IS NOT NULL GROUP BY top_category, n
