SELECT brand, total_events, avg_price, total_value FROM {{brand_money}} WHERE brand IS NOT NULL
