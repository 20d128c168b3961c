WITH nodes AS (
    SELECT *, string_split(coalesce(nullif(category_code, ''), 'uncategorized'), '.') AS parts,
           generate_subscripts(parts, 1)::INT AS depth
    FROM {{history}}
)
SELECT array_to_string(parts[:depth], '.') AS category_path,
       CASE WHEN depth > 1 THEN array_to_string(parts[:depth - 1], '.') END AS parent_path,
       depth, count(*) AS event_count,
       {{views}} AS views, {{carts}} AS carts, {{purchases}} AS purchases,
       {{revenue}} AS revenue, count(DISTINCT nullif(product_id, '')) AS products
FROM nodes GROUP BY category_path, parent_path, depth
