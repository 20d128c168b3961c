SELECT partition_id, msg_offset,
       CASE WHEN NOT decodable THEN 'undecodable' WHEN ts IS NULL THEN 'bad_time' ELSE 'ok' END
           AS status,
       event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session,
       produced_at, ts AS event_timestamp
FROM {{decoded_messages}}
