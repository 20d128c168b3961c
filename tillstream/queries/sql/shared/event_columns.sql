SELECT unnest(['event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand',
               'price', 'user_id', 'user_session']) AS column_name,
       unnest(range(1, 10))::INT AS column_no
