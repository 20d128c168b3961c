-- One row per cell of the relation `events`. A price is given as text too, with one zero.
SELECT unnest(['event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand',
               'price', 'user_id', 'user_session']) AS column_name,
       unnest([event_time, event_type, product_id, category_id, category_code, brand,
               CASE WHEN price = 0 THEN '0' WHEN isnan(price) THEN 'NaN' ELSE price::VARCHAR END,
               user_id, user_session]) AS cell,
       1 AS present
FROM events
