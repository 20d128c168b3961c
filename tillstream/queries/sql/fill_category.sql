SELECT * REPLACE (coalesce(nullif(category_code, ''), 'uncategorized') AS category_code),
       coalesce(string_split(nullif(e.category_code, ''), '.')[1], 'uncategorized') AS top_category,
       coalesce(e.category_code, '') = '' AS was_filled
FROM shop_events AS e
