"""Helpers for unpivoting columns into rows and using aggregates as scalar subqueries."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Record = Mapping[str, object]


def to_struct_array(records: Iterable[Record]) -> Column:
    """Build an array of structs from records whose values are columns or literals."""
    return F.array(
        *(
            F.struct(*(F.lit(v).alias(name) for name, v in record.items()))
            for record in records
        )
    )


def explode_records(records: Iterable[Record]) -> Column:
    """Return a select expression that explodes each input row into one row per record."""
    return F.inline(to_struct_array(records))


def aggregate_into_rows(df: DataFrame, records: Iterable[Record]) -> DataFrame:
    """Compute all aggregates in one scan and return one row per record, even if `df` is empty."""
    return df.agg(to_struct_array(records).alias("rows")).select(F.inline("rows"))


def constant_frame(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    """Build a small DataFrame of literals. Unlike `createDataFrame`, it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery."""
    return df.agg(aggregate).scalar()


def scalar_row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery. On Parquet, this reads no columns."""
    return scalar_aggregate(df, F.count("*"))
