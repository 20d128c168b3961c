WITH used AS (SELECT * FROM {{history}} WHERE user_id <> '' AND product_id <> '' AND ts IS NOT NULL),
purchases AS (
    SELECT user_id, product_id, ts AS purchased_at, count(*) AS units
    FROM used WHERE event_type = 'purchase' GROUP BY ALL
), views AS (
    SELECT user_id, product_id, ts, sum(count(*)) OVER so_far AS seen, min(ts) OVER so_far AS first_ts
    FROM used WHERE event_type = 'view' GROUP BY user_id, product_id, ts
    WINDOW so_far AS (PARTITION BY user_id, product_id ORDER BY ts)
)
SELECT p.*, coalesce(seen, 0)::BIGINT AS views_before,
       date_diff('second', first_ts, purchased_at) AS seconds_since_first_view,
       date_diff('second', ts, purchased_at) AS seconds_since_last_view
FROM purchases AS p
ASOF LEFT JOIN views AS v
    ON v.user_id = p.user_id AND v.product_id = p.product_id AND purchased_at >= v.ts
