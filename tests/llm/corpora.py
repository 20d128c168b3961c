"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = [
    "key",
    "Score",
    "size",
    "row",
    "plan",
    "listed",
    "lines",
    "shard",
    "count",
    "a.b",
]


def random_words(seed, count):
    """Generate random words with a negligible chance of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abdefghiklmnoprstu", k=rng.randint(5, 9)))
        for _ in range(count)
    ]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[^ \t-\r]+", lowered)


def make_corpus(spark, rows):
    """Create a documents DataFrame from texts (ids start at 0) or tuples of the leading columns."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    padded_rows = [row + ("en", "web")[len(row) - 2 :] for row in rows]
    return table(spark, padded_rows, SCHEMA)


def table(spark, rows, schema):
    """Create a DataFrame via Arrow, so that scanning it does not need a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"map('n', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n ", "en", ""),
    (4, "Word", None, "web"),
    (5, random_text(5, 30), "de", None),
    (5, random_text(5, 30), "de", None),
    (6, random_text(6, 30), "de", "books"),
    (6, random_text(60, 30), "de", "books"),
    (None, random_text(7, 30), "fr", "books"),
    (8, random_text(8, 30_000), "en", "web"),
    (9, "é" * 50_000 + " 漢字 🙂\x00", "en", "web"),
]
