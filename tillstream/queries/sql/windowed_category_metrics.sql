SELECT window_start, window_end, top_category, count(*) AS view_count, {{views}} AS views,
       {{purchases}} AS purchase_count
FROM {{windowed_events}} WHERE top_category IS NOT NULL GROUP BY ALL
