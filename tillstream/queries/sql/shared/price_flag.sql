CASE WHEN price IS NULL OR isnan(price) THEN 'missing' WHEN price < 0.01 THEN 'too_low'
     WHEN price > 5000 THEN 'too_high' ELSE 'ok' END
