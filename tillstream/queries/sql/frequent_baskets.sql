WITH RECURSIVE items AS (
    SELECT DISTINCT user_session, product_id FROM shop_events
    WHERE event_type IN ('cart', 'purchase') AND user_session <> '' AND product_id <> ''
), occurrences AS (
    SELECT user_session, [product_id] AS products, count(*) OVER (PARTITION BY product_id) AS baskets,
           (SELECT count(DISTINCT user_session) FROM items) AS n
    FROM items
    UNION ALL
    SELECT user_session, list_append(products, product_id),
           count(*) OVER (PARTITION BY products, product_id), n
    FROM occurrences JOIN items USING (user_session)
    WHERE product_id > products[-1] AND baskets >= greatest(3, ceil(n / 10000))
)
SELECT DISTINCT products, len(products)::INT AS set_size, baskets, baskets / n AS support
FROM occurrences WHERE len(products) > 1 AND baskets >= greatest(3, ceil(n / 10000))
