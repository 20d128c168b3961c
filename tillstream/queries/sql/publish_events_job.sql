SELECT event_type AS msg_key,
       coalesce(event_time, '') AS event_time, coalesce(event_type, '') AS event_type,
       coalesce(product_id, '') AS product_id, coalesce(category_id, '') AS category_id,
       coalesce(category_code, '') AS category_code, coalesce(brand, '') AS brand, price,
       coalesce(user_id, '') AS user_id, coalesce(user_session, '') AS user_session
FROM {{csv_events}}
WHERE amount IS NOT NULL
