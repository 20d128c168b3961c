WITH used AS (SELECT * FROM {{history}} WHERE brand <> '' AND top_category IS NOT NULL),
grid AS (
    SELECT brand, top_category, coalesce(observed, 0) AS event_count,
           brand_rows * category_rows / (SELECT count(*) FROM used) AS expected_count
    FROM (SELECT brand, count(*) AS brand_rows FROM used GROUP BY brand)
    JOIN (SELECT top_category, count(*) AS category_rows FROM used GROUP BY top_category) ON true
    LEFT JOIN (SELECT brand, top_category, count(*) AS observed FROM used GROUP BY ALL)
        USING (brand, top_category)
)
SELECT *, event_count / expected_count AS lift,
       (SELECT sqrt(sum((event_count - expected_count) ** 2 / expected_count) / sum(event_count)
                    / nullif(least(count(DISTINCT brand), count(DISTINCT top_category)) - 1, 0))
        FROM grid) AS cramers_v
FROM grid WHERE event_count > 0
