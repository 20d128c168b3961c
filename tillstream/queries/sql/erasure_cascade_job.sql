WITH touched AS (
    SELECT DISTINCT user_id, product_id FROM {{history}}
    WHERE user_id <> '' AND product_id <> '' AND ts < '2024-03-04'
      AND event_type IN ('view', 'cart', 'purchase')
),
stored AS (
    SELECT if(ts IS NULL, 'clean_quarantine', 'clean_archive') AS store_name, user_id, 1 AS n
    FROM (SELECT DISTINCT * FROM {{history}})
    UNION ALL
    SELECT 'export_' || unnest(['parquet', 'orc', 'json', 'csv']), user_id, 1 FROM shop_events
    UNION ALL
    SELECT if(ts IS NULL, 'topic_rejects', 'topic_archive'), user_id, 1 FROM {{decoded_messages}}
    UNION ALL
    SELECT 'recommendations', user_id,
           least(10, (SELECT count(DISTINCT product_id) FROM touched) - count(*))
    FROM touched GROUP BY user_id
    UNION ALL
    SELECT unnest(['clean_archive', 'clean_quarantine', 'export_parquet', 'export_orc',
                   'export_json', 'export_csv', 'topic_archive', 'topic_rejects',
                   'recommendations']), NULL, 0
)
SELECT store_name, sum(n)::BIGINT AS rows_before, sum(if(goes, n, 0))::BIGINT AS erased,
       count(DISTINCT user_id) FILTER (goes AND n > 0) AS erased_users,
       rows_before - erased AS rows_after
FROM (SELECT *, user_id <> '' AND user_id IN (SELECT user_id FROM erasure_requests) AS goes
      FROM stored)
GROUP BY store_name
