-- Every line below a header, read as an event.
SELECT *, {{event_instant}} AS ts,
       CASE WHEN isfinite(price) THEN price END AS amount,
       string_split(category_code, '.')[1] AS top_category
FROM (
    SELECT *, fields[1] AS event_time, fields[2] AS event_type, fields[3] AS product_id,
           fields[4] AS category_id, fields[5] AS category_code, fields[6] AS brand,
           CASE WHEN regexp_full_match(fields[7], {{number_pattern}})
                THEN try_cast(fields[7] AS DOUBLE) END AS price,
           fields[8] AS user_id, fields[9] AS user_session
    FROM {{csv_fields}}
    WHERE line_no <> 1
)
