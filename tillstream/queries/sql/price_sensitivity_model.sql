WITH cells AS (
    SELECT top_category, product_id, {{views}} AS w, ln(amount) AS x, {{carts}} / w AS y
    FROM (SELECT * FROM {{history}} WHERE product_id <> '' AND top_category IS NOT NULL AND amount > 0)
    GROUP BY top_category, product_id, amount HAVING w > 0
), centred AS (
    SELECT *, x - sum(w * x) OVER product / sum(w) OVER product AS dx,
           y - sum(w * y) OVER product / sum(w) OVER product AS dy, count(*) OVER product AS prices
    FROM cells WINDOW product AS (PARTITION BY top_category, product_id)
)
SELECT top_category, count(*) AS cells, sum(w)::BIGINT AS views,
       count(DISTINCT product_id) FILTER (prices > 1) AS repriced_products,
       CASE WHEN repriced_products > 0 THEN sum(w * dx * dy) / sum(w * dx * dx) END AS slope
FROM centred GROUP BY top_category
