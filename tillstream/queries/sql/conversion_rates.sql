SELECT {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases,
       {{view_to_cart_rate}} AS view_to_cart_rate,
       {{view_to_purchase_rate}} AS view_to_purchase_rate,
       (20000 * purchases + carts) // nullif(2 * carts, 0) / 100 AS cart_to_purchase_rate
FROM shop_events
