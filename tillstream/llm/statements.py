"""DuckDB statements over the `documents` view, for the parts of the queries expressible in SQL."""

_WORDS_SQL = r"""
    SELECT doc_id, source, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE texts AS ({_WORDS_SQL}),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 4, 1) + 1),
            lambda place: array_to_string(words[place:place + 4], ' '))) AS shingle
        FROM texts WHERE len(words) > 0
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS size
        FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    pairs AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 75 * (x.size + y.size - common)
    ),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION
        SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, size AS n_shingles, min(other) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

DOCUMENT_AND_SOURCE_SIZES = f"""
    SELECT doc_id, len(words) AS size,
        CAST(sum(len(words)) OVER (PARTITION BY source) AS BIGINT) AS source_size
    FROM ({_WORDS_SQL})
"""
