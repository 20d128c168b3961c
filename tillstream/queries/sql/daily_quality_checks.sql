SELECT event_date, event_count,
       unnest(['readable_time', 'funnel_type', 'plausible_price', 'has_product', 'has_user',
               'has_session', 'has_brand', 'has_category']) AS rule,
       event_count - unnest(sound) AS violations,
       unnest([0, 2, 1, 1, 1, 1, 10, 15])::DOUBLE AS tolerated_pct,
       (20000 * violations + event_count) // (2 * event_count) / 100 AS violation_pct,
       100 * violations <= tolerated_pct * event_count AS passed
FROM (
    SELECT ts::DATE AS event_date, count(*) AS event_count,
           [count(ts), {{views}} + {{carts}} + {{purchases}},
            count(*) FILTER (amount BETWEEN 0.01 AND 5000), count(nullif(product_id, '')),
            count(nullif(user_id, '')), count(nullif(user_session, '')), count(nullif(brand, '')),
            count(top_category)] AS sound
    FROM {{history}} GROUP BY event_date
)
