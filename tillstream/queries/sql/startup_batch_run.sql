SELECT unnest(['column_profile', 'funnel_summary', 'type_brand_counts', 'conversion_rates',
               'quality_score', 'views_per_brand', 'cart_per_brand', 'purchase_per_brand',
               'brand_report', 'category_report']) AS output_name,
       unnest(repeat(['profile'], 5) || repeat(['reports'], 5)) AS stage,
       unnest(sizes) AS row_count,
       records_loaded
FROM (
    SELECT count(*) AS records_loaded,
           [9, count(DISTINCT [event_type]), count(DISTINCT [event_type, brand]), 1, 1,
            count(DISTINCT [brand]) FILTER (event_type = 'view'),
            count(DISTINCT [brand]) FILTER (event_type = 'cart'),
            count(DISTINCT [brand]) FILTER (event_type = 'purchase'),
            count(DISTINCT [brand]), least(count(DISTINCT top_category), 10)] AS sizes
    FROM {{csv_events}}
)
