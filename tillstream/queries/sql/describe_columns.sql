WITH events AS (SELECT * FROM shop_events),
numbers AS (
    SELECT column_name, cell,
           CASE WHEN column_name <> 'price' THEN cell END AS text,
           CASE WHEN regexp_full_match(text, '[0-9]{1,19}') THEN try_cast(text AS HUGEINT) END AS whole,
           CASE WHEN column_name = 'price' AND isfinite(try_cast(cell AS DOUBLE))
                THEN try_cast(cell AS DOUBLE) END AS amount
    FROM {{event_columns}} LEFT JOIN {{cells}} USING (column_name)
)
SELECT column_name, count(cell) AS value_count, count(whole) + count(amount) AS number_count,
       coalesce(avg(whole), avg(amount)) AS mean,
       coalesce(stddev_samp(whole - smallest), stddev_samp(amount)) AS stddev,
       min(text) AS min_text, max(text) AS max_text, min(amount) AS min_price, max(amount) AS max_price
FROM (SELECT *, min(whole) OVER (PARTITION BY column_name) AS smallest FROM numbers)
GROUP BY column_name
