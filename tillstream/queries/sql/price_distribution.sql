SELECT {{price_range}} AS price_range,
       list_position(['0-50', '50-100', '100-200', '200-500', '500-1000', '1000+', 'unknown'],
                     price_range) AS band_no,
       count(*) AS event_count
FROM shop_events GROUP BY price_range
