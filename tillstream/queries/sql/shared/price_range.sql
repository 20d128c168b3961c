CASE WHEN price IS NULL OR isnan(price) THEN 'unknown'
     WHEN price < 50 THEN '0-50'
     WHEN price < 100 THEN '50-100'
     WHEN price < 200 THEN '100-200'
     WHEN price < 500 THEN '200-500'
     WHEN price < 1000 THEN '500-1000'
     ELSE '1000+' END
