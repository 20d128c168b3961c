SELECT file_id, line_no,
       event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session
FROM {{csv_events}}
ORDER BY file_id, line_no
LIMIT 5
