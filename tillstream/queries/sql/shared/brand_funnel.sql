SELECT brand, {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases,
       {{revenue}} AS revenue,
       {{view_to_cart_rate}} AS view_to_cart_rate,
       {{view_to_purchase_rate}} AS view_to_purchase_rate
FROM {{history}}
GROUP BY brand
