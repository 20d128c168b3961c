WITH cells AS (
    SELECT file_id, line_no, is_blank, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS cell
    FROM {{csv_fields}}
), filled AS (
    SELECT *,
           CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN try_cast(cell AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(cell, {{number_pattern}}) THEN try_cast(cell AS DOUBLE) END AS x
    FROM cells WHERE line_no <> 1 AND NOT is_blank AND cell IS NOT NULL
), typed AS (
    SELECT *,
           CASE WHEN bool_and(whole IS NOT NULL) OVER col THEN 'bigint'
                WHEN bool_and(x IS NOT NULL) OVER col THEN 'double' ELSE 'string' END AS kind,
           whole::HUGEINT - min(whole) OVER col AS shifted
    FROM filled WINDOW col AS (PARTITION BY file_id, column_no)
), numbers AS (
    SELECT *, CASE WHEN kind <> 'string' AND isfinite(x) THEN x END AS value FROM typed
)
SELECT file_id, column_no, header.cell AS column_name, coalesce(kind, 'string') AS inferred_type,
       CASE WHEN kind = 'string' THEN count(*) ELSE count(value) END AS value_count,
       avg(value) AS mean,
       CASE WHEN kind = 'bigint' THEN stddev_samp(shifted) ELSE stddev_samp(value) END AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT * FROM cells WHERE line_no = 1) AS header LEFT JOIN numbers USING (file_id, column_no)
GROUP BY file_id, column_no, header.cell, kind
