WITH events AS (SELECT * FROM shop_events)
SELECT column_name, cell AS heavy_value, count(*) AS count_estimate,
       (SELECT count(*) FROM events) AS total_rows
FROM {{cells}}
WHERE column_name IN ('product_id', 'brand', 'user_id', 'user_session') AND cell <> ''
GROUP BY column_name, cell HAVING 100 * count(*) >= (SELECT count(*) FROM events)
