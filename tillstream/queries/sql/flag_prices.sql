SELECT *, {{price_flag}} AS price_flag FROM shop_events WHERE price_flag <> 'ok'
