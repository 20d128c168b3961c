SELECT count(*) AS total_rows, 9 AS total_columns,
       (SELECT string_agg(column_name, ', ' ORDER BY column_no) FROM {{event_columns}}) AS column_names
FROM shop_events
