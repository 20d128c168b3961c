SELECT * FROM {{brand_funnel}}
