WITH events AS {{windowed_events}}
SELECT user_id, product_id, ts AS carted_at, ts + INTERVAL 1800 SECOND AS deadline,
       max(amount) AS price
FROM events AS cart
WHERE event_type = 'cart' AND user_id <> '' AND product_id <> ''
  AND ts + INTERVAL 1810 SECOND < (SELECT max(ts) FROM events)
  AND NOT EXISTS (
      FROM events
      WHERE event_type = 'purchase' AND user_id = cart.user_id AND product_id = cart.product_id
        AND ts BETWEEN cart.ts AND cart.ts + INTERVAL 1800 SECOND)
GROUP BY user_id, product_id, ts
