SELECT file_id,
       CASE WHEN is_blank THEN 'blank'
            WHEN line_text = header THEN 'repeated_header'
            WHEN len(fields) <> 9 THEN 'field_count'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN coalesce(event_type, '') NOT IN ('view', 'cart', 'purchase') THEN 'bad_type'
            WHEN amount IS NULL THEN 'bad_price'
            WHEN user_id IS NULL THEN 'missing_user'
            ELSE 'ok' END AS verdict,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM {{csv_records}}
LEFT JOIN (SELECT file_id, line_text AS header FROM event_csv_lines WHERE line_no = 1) USING (file_id)
GROUP BY file_id, verdict
