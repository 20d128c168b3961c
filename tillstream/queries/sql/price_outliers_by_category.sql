WITH numbered AS (
    SELECT category_id, product_id, price, price::VARCHAR::DECIMAL(34, 18) AS exact,
           row_number() OVER (PARTITION BY category_id ORDER BY price) AS place,
           count(*) OVER (PARTITION BY category_id) AS n
    FROM (SELECT category_id, product_id, amount AS price FROM {{history}})
    WHERE category_id <> '' AND price IS NOT NULL
)
SELECT e.category_id, e.product_id, e.price,
       CASE WHEN e.price < low.price THEN 'low' ELSE 'high' END AS side,
       low.price AS q1, high.price AS q3, count(*) AS event_count
FROM numbered AS e
JOIN (SELECT * FROM numbered WHERE place = ceil(n / 4)) AS low USING (category_id)
JOIN (SELECT * FROM numbered WHERE place = ceil(3 * n / 4)) AS high USING (category_id)
WHERE e.exact < low.exact - 3 * (high.exact - low.exact)
   OR e.exact > high.exact + 3 * (high.exact - low.exact)
GROUP BY ALL
