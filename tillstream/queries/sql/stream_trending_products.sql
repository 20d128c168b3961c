WITH wanted AS (
    SELECT product_id, event_type,
           time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{windowed_events}} WHERE event_type IN ('cart', 'purchase') AND product_id <> ''
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT AS place,
       product_id, {{carts}} AS carts, {{purchases}} AS purchases
FROM wanted GROUP BY window_start, product_id QUALIFY place <= 10
