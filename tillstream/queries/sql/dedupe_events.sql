SELECT DISTINCT * FROM shop_events
