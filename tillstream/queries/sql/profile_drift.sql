WITH dimensions AS (
    SELECT unnest(['event_type', 'product_id', 'category_code', 'brand', 'price_range']) AS dimension,
           unnest(range(1, 6)) AS place
), labelled AS (
    SELECT is_new, unnest(range(1, 6)) AS place,
           nullif(unnest([event_type, product_id, category_code, brand,
                          nullif({{price_range}}, 'unknown')]), '') AS value
    FROM (SELECT *, false AS is_new FROM shop_events UNION ALL SELECT *, true FROM backfill_events)
), shares AS (
    SELECT dimension, value,
           count(*) FILTER (NOT is_new) AS in_base, count(*) FILTER (is_new) AS in_new,
           in_base / (SELECT nullif(count(*), 0) FROM shop_events) AS base_share,
           in_new / (SELECT nullif(count(*), 0) FROM backfill_events) AS new_share
    FROM dimensions LEFT JOIN labelled USING (place) GROUP BY dimension, value
)
SELECT dimension, sum(abs(base_share - new_share)) / 2 AS distance,
       sum(base_share * (value IS NULL)::INT) AS base_missing_share,
       sum(new_share * (value IS NULL)::INT) AS new_missing_share,
       count(value) FILTER (in_base = 0) AS new_values,
       count(value) FILTER (in_new = 0) AS absent_values
FROM shares GROUP BY dimension
