SELECT partition_id, msg_offset, appended_at,
       event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session,
       produced_at
FROM {{json_events}}
