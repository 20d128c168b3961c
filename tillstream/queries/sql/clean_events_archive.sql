SELECT ts::DATE AS event_date, ts AS event_timestamp, event_type, product_id, category_id,
       coalesce(nullif(category_code, ''), 'uncategorized') AS category_code,
       brand, price, user_id, user_session, {{price_flag}} AS price_flag
FROM (SELECT DISTINCT * FROM {{history}}) WHERE ts IS NOT NULL
