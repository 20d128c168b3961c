"""DataFrame helpers shared by the corpus operators."""

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.plans.scratch import stage
from tillstream.session import changed_settings

BROADCAST_ROWS = 500_000
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: several copies of each text batch are held outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_key() -> Column:
    """Return a join key that identifies documents even with null or duplicate IDs. Sorts by ID."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("digest"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with changed_settings(df.sparkSession, _MATERIALIZE_CONF):
        return stage(df)


def sample_by_hash(rows: DataFrame, count: int, hash_col: Column) -> DataFrame:
    """Return the `count` rows with the lowest 64-bit `hash_col`, in ascending hash order.

    A prefilter keeps about twice that many rows, so the input to the final top-k task is bounded
    regardless of the number of upstream tasks.
    """
    fraction = (2 * count + 100) / max(rows.count(), 1)
    return (
        rows.filter(hash_col / 2.0**64 + 0.5 <= fraction).orderBy(hash_col).limit(count)
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size, together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object. Needed because broadcasts pickle classes by reference."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._model),)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if small. Large ones are shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def semi_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows of `docs` whose `doc_key()` is in column `key` of the materialized `keys`."""
    return _join_on_doc_key(docs, keys, "semi")


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `doc_key()` is in column `key` of the materialized `keys`."""
    return _join_on_doc_key(docs, keys, "anti")


def _join_on_doc_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_col = unique_column_name(docs, "listed")
    keys = broadcast_if_small(keys.select(F.col("key").alias(key_col)))
    return docs.join(keys, doc_key() == F.col(key_col), how)
