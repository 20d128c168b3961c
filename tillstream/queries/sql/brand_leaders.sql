SELECT measure,
       (row_number() OVER (PARTITION BY measure ORDER BY measure_value DESC, brand))::INT AS place,
       brand, measure_value
FROM (
    SELECT brand, unnest(['total_value', 'avg_price', 'revenue', 'view_to_purchase_rate']) AS measure,
           unnest([total_value, avg_price, revenue, {{view_to_purchase_rate}}]) AS measure_value
    FROM {{brand_money}} WHERE brand <> '' AND views >= 50
)
WHERE measure_value IS NOT NULL QUALIFY place <= 3
