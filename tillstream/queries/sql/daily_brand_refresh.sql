SELECT ts::DATE AS event_date, brand, count(*) AS event_count,
       {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases,
       {{revenue}} AS revenue, {{view_to_purchase_rate}} AS view_to_purchase_rate
FROM (
    SELECT ts, brand, event_type, amount FROM {{history}}
    UNION ALL SELECT ts, brand, event_type, amount FROM {{csv_events}}
)
WHERE ts IS NOT NULL GROUP BY event_date, brand
