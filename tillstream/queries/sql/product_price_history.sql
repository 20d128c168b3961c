WITH instants AS (
    SELECT product_id, ts, min(amount) AS price,
           lag(min(amount)) OVER (PARTITION BY product_id ORDER BY ts) AS previous_price
    FROM {{history}} WHERE product_id <> '' AND amount > 0 AND ts IS NOT NULL
    GROUP BY product_id, ts
)
SELECT product_id, ts AS valid_from, lead(ts) OVER (PARTITION BY product_id ORDER BY ts) AS valid_to,
       price, previous_price
FROM instants WHERE price IS DISTINCT FROM previous_price
