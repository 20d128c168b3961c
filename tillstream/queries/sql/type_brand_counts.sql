SELECT event_type, brand, count(*) AS event_count,
       row_number() OVER (ORDER BY count(*) DESC, event_type NULLS LAST, brand NULLS LAST) AS place
FROM shop_events GROUP BY event_type, brand
