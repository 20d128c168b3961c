WITH fresh AS (SELECT * FROM {{brand_funnel}} WHERE brand <> '')
SELECT *, CASE WHEN brand IN (SELECT brand FROM stored_brand_analytics)
               THEN 'replaced' ELSE 'inserted' END AS outcome
FROM fresh
UNION ALL
SELECT *, 'kept' FROM stored_brand_analytics WHERE brand NOT IN (SELECT brand FROM fresh)
