WITH events AS (SELECT * FROM {{windowed_events}} WHERE user_id <> '' AND product_id <> '')
SELECT p.partition_id AS purchase_partition, p.msg_offset AS purchase_offset,
       v.partition_id AS view_partition, v.msg_offset AS view_offset, user_id, product_id,
       p.ts AS purchased_at, v.ts AS viewed_at, date_diff('second', v.ts, p.ts) AS lag_seconds
FROM events AS p JOIN events AS v USING (user_id, product_id)
WHERE p.event_type = 'purchase' AND v.event_type = 'view' AND lag_seconds BETWEEN 0 AND 1800
