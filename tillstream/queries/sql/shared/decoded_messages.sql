-- Every message with its event fields, which are null unless it is decodable.
SELECT *, {{event_instant}} AS ts,
       CASE WHEN regexp_full_match(
                produced_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(produced_at AS TIMESTAMP) END AS sent,
       CASE WHEN isfinite(price) THEN price END AS amount,
       string_split(nullif(category_code, ''), '.')[1] AS top_category
FROM (
    SELECT partition_id, msg_offset, make_timestamp(epoch_us(appended_at)) AS appended_at, msg_value,
           body IS NOT NULL AS decodable,
           body ->> 'event_time' AS event_time, body ->> 'event_type' AS event_type,
           body ->> 'product_id' AS product_id, body ->> 'category_id' AS category_id,
           body ->> 'category_code' AS category_code, body ->> 'brand' AS brand,
           CASE WHEN json_type(body, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(body ->> 'price' AS DOUBLE) END AS price,
           body ->> 'user_id' AS user_id, body ->> 'user_session' AS user_session,
           body ->> 'produced_at' AS produced_at
    FROM (
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
        FROM (SELECT *, try(decode(msg_value)) AS text FROM event_messages)
    )
)
