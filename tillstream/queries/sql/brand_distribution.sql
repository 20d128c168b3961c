SELECT brand, count(*) AS count, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM shop_events GROUP BY brand
