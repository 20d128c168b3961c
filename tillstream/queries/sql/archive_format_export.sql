WITH events AS (SELECT * FROM shop_events)
SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS file_format, *
FROM (
    SELECT column_name, count(present) AS row_count, count(present) - count(cell) AS null_count,
           CASE WHEN column_name <> 'price' THEN count(*) FILTER (cell = '') END AS empty_count,
           CASE WHEN column_name <> 'price'
                THEN coalesce(sum(length(cell)), 0)::BIGINT END AS code_points,
           CASE WHEN column_name = 'price' THEN count(*) FILTER (cell = 'NaN') END AS nan_count,
           CASE WHEN column_name = 'price'
                THEN (SELECT coalesce(sum(price), 0) FROM events WHERE isfinite(price)) END AS price_sum
    FROM {{event_columns}} LEFT JOIN {{cells}} USING (column_name)
    GROUP BY column_name
)
