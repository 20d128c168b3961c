WITH used AS (
    SELECT DISTINCT user_session, product_id, event_type, ts
    FROM {{history}} WHERE user_session <> '' AND product_id <> '' AND ts IS NOT NULL
), views AS (SELECT * FROM used WHERE event_type = 'view'),
carts AS (
    SELECT * FROM used AS e WHERE event_type = 'cart' AND EXISTS (
        FROM views WHERE user_session = e.user_session AND product_id = e.product_id AND ts <= e.ts)
), purchases AS (
    SELECT * FROM used AS e WHERE event_type = 'purchase' AND EXISTS (
        FROM carts WHERE user_session = e.user_session AND product_id = e.product_id AND ts <= e.ts)
)
SELECT session_date, count(*) AS sessions, count(*) FILTER (has_viewed) AS viewed,
       count(*) FILTER (has_carted) AS carted, count(*) FILTER (has_purchased) AS purchased,
       (20000 * carted + viewed) // nullif(2 * viewed, 0) / 100 AS view_to_cart_rate,
       (20000 * purchased + carted) // nullif(2 * carted, 0) / 100 AS cart_to_purchase_rate
FROM (
    SELECT min(ts)::DATE AS session_date,
           user_session IN (SELECT user_session FROM views) AS has_viewed,
           user_session IN (SELECT user_session FROM carts) AS has_carted,
           user_session IN (SELECT user_session FROM purchases) AS has_purchased
    FROM used GROUP BY user_session
)
GROUP BY session_date
