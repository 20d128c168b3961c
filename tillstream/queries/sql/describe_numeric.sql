WITH events AS (SELECT * FROM shop_events),
numbers AS (
    SELECT column_name, try_cast(cell AS BIGINT)::DOUBLE AS value,
           try_cast(cell AS BIGINT)::HUGEINT
               - min(try_cast(cell AS BIGINT)) OVER (PARTITION BY column_name) AS shifted
    FROM {{cells}}
    WHERE column_name IN ('product_id', 'category_id', 'user_id')
      AND regexp_full_match(cell, '[+-]?[0-9]+')
    UNION ALL
    SELECT 'price', price, price FROM events
)
SELECT column_name, count(*) AS value_count, avg(value) AS mean, stddev_samp(shifted) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM numbers WHERE isfinite(value) GROUP BY column_name
