SELECT time_bucket(INTERVAL 2 SECOND, sent) AS window_start,
       window_start + INTERVAL 2 SECOND AS window_end, top_category, count(*) AS view_count,
       {{views}} AS views, {{purchases}} AS purchase_count
FROM {{json_events}} WHERE sent IS NOT NULL AND top_category IS NOT NULL
GROUP BY window_start, top_category
