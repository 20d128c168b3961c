WITH events AS (
    SELECT appended_at, ts, price, amount,
           nullif(COLUMNS('^(event_type|product_id|category_.*|brand|user_.*)$'), '') AS "\1"
    FROM (FROM {{history}} UNION ALL BY NAME FROM {{json_events}})
    WHERE ts NOT NULL
),
past AS (SELECT * EXCLUDE (appended_at) FROM events WHERE appended_at IS NULL),
layers AS (
    SELECT *, true AS is_batch FROM past
    UNION ALL
    SELECT *, true FROM (
        SELECT * EXCLUDE (appended_at) FROM events WHERE appended_at < '2024-04-02' EXCEPT FROM past
    )
    UNION ALL
    SELECT * EXCLUDE (appended_at), false FROM events WHERE appended_at >= '2024-04-02'
)
SELECT ts::DATE AS event_date, brand, count(*) FILTER (is_batch) AS batch_events,
       count(*) FILTER (NOT is_batch) AS speed_events, {{views}} AS views, {{carts}} AS carts,
       {{purchases}} AS purchases, {{revenue}} AS revenue
FROM layers
GROUP BY ALL
