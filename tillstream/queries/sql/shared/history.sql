-- The event history with its time, finite price and top category.
SELECT *, {{event_instant}} AS ts,
       CASE WHEN isfinite(price) THEN price END AS amount,
       string_split(nullif(category_code, ''), '.')[1] AS top_category
FROM shop_events
