-- Per brand: sums and means of exact prices, computed in units of 1e-12 and given to the cent.
SELECT *,
       sign(total) * ((abs(total) + 5000000000) // 10000000000) / 100 AS total_value,
       sign(paid) * ((abs(paid) + 5000000000) // 10000000000) / 100 AS revenue,
       sign(total) * ((abs(total) + 5000000000 * priced) // nullif(10000000000 * priced, 0)) / 100
           AS avg_price
FROM (
    SELECT brand, count(event_type) AS total_events, {{views}} AS views, {{purchases}} AS purchases,
           count(units)::HUGEINT AS priced, coalesce(sum(units), 0) AS total,
           coalesce(sum(units) FILTER (event_type = 'purchase'), 0) AS paid
    FROM (
        SELECT *, (amount::VARCHAR::DECIMAL(24, 12) * 1000000000000)::HUGEINT AS units
        FROM {{history}}
    )
    GROUP BY brand
)
