SELECT count(*) AS total_rows, 9 AS total_columns, 9 * total_rows AS total_cells,
       total_cells - count(event_time) - count(event_type) - count(product_id) - count(category_id)
           - count(category_code) - count(brand) - count(*) FILTER (NOT isnan(price))
           - count(user_id) - count(user_session) AS null_cells,
       (20000 * (total_cells - null_cells) + total_cells) // nullif(2 * total_cells, 0) / 100
           AS completeness_score,
       (20000 * count(DISTINCT user_session) + total_rows) // nullif(2 * total_rows, 0) / 100
           AS session_uniqueness_pct,
       (20000 * count(DISTINCT user_id) + total_rows) // nullif(2 * total_rows, 0) / 100
           AS user_uniqueness_pct
FROM shop_events
