-- Every line of the export with the list of its fields.
SELECT file_id, line_no, line_text, regexp_full_match(line_text, '[ \t]*') AS is_blank,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
       ) AS fields
FROM event_csv_lines
