-- The per-column profile of the relation `events`.
SELECT column_name, column_no,
       CASE WHEN column_name = 'price' THEN 'double' ELSE 'string' END AS data_type,
       true AS nullable,
       count(present) AS total_rows,
       count(present) FILTER (cell IS NULL OR (column_name = 'price' AND cell = 'NaN')) AS null_count,
       100 * null_count / nullif(total_rows, 0) AS null_pct,
       CASE WHEN column_name <> 'price'
            THEN count(present) FILTER (coalesce(cell, '') = '') END AS blank_count,
       100 * count(cell) / nullif(total_rows, 0) AS completeness_pct,
       count(DISTINCT cell) AS distinct_count,
       100 * distinct_count / nullif(total_rows, 0) AS distinct_pct
FROM {{event_columns}} LEFT JOIN {{cells}} USING (column_name)
GROUP BY column_name, column_no
