WITH events AS {{windowed_events}}
SELECT 'event_counts' AS output_name, window_start, window_end, NULL::VARCHAR AS label, event_type,
       count(*) AS event_count, sum(amount) AS total_value, avg(amount) AS avg_price,
       NULL::BIGINT AS purchase_count
FROM events GROUP BY window_start, window_end, event_type
UNION ALL
SELECT 'brand_metrics', window_start, window_end, brand, event_type,
       count(*), sum(amount), avg(amount), NULL
FROM events GROUP BY window_start, window_end, brand, event_type
UNION ALL
SELECT 'category_metrics', window_start, window_end, top_category, NULL,
       count(*), NULL, NULL, {{purchases}}
FROM events WHERE top_category IS NOT NULL GROUP BY window_start, window_end, top_category
