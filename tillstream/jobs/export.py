"""Export the event history in several file formats and reconcile each export with the source."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillstream.functions.measures import total
from tillstream.functions.prices import finite_or_null
from tillstream.jobs.results import ReconciliationError
from tillstream.plans.parallel import map_in_parallel
from tillstream.plans.reshape import to_struct_array
from tillstream.plans.scratch import materialize
from tillstream.schema import EVENT_COLUMNS, TEXT_COLUMNS
from tillstream.sources.formats import FILE_FORMATS, read_format, write_export


def export_events(
    events: DataFrame,
    output: str,
    formats: Sequence[str] = FILE_FORMATS,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite one directory per format under `output` and return each export's control totals.

    Each export is read back, and `ReconciliationError` is raised if its totals or fingerprint
    differ from the input's.
    """
    spark = events.sparkSession

    def export_and_compute_totals(file_format: str | None) -> DataFrame:
        if file_format is None:
            return materialize(control_totals(events))
        write_export(events, output, file_format, compression)
        return materialize(control_totals(read_format(spark, output, file_format)))

    source_totals, *export_totals = map_in_parallel(
        spark, export_and_compute_totals, [None, *formats]
    )
    labelled_totals = (
        df.withColumn("file_format", F.lit(name))
        for name, df in zip(formats, export_totals)
    )
    actual = reduce(DataFrame.union, labelled_totals)

    expected = _deterministic_totals(source_totals.first())
    mismatched_formats = [
        row.file_format
        for row in actual.collect()
        if _deterministic_totals(row) != expected
    ]
    if mismatched_formats:
        raise ReconciliationError(
            f"These exports do not read back as their input: {mismatched_formats}"
        )
    return actual.select("file_format", F.inline("columns"))


def control_totals(events: DataFrame) -> DataFrame:
    """Return one row with per-column totals in `columns` and an order-independent `fingerprint`."""

    def build_column_totals(name: str) -> dict[str, object]:
        value, is_text = F.col(name), name in TEXT_COLUMNS
        return {
            "column_name": name,
            "row_count": F.count("*"),
            "null_count": F.count_if(value.isNull()),
            "empty_count": F.count_if(value == "") if is_text else None,
            "code_points": total(F.length(value)) if is_text else None,
            "nan_count": None if is_text else F.count_if(F.isnan(value)),
            "price_sum": None if is_text else total(finite_or_null(value)),
        }

    # xxhash64 skips nulls, so add null flags to detect values shifted into an adjacent null column.
    row_hash = F.xxhash64(*EVENT_COLUMNS, *map(F.isnull, EVENT_COLUMNS))
    return events.withColumn("hash", row_hash).agg(
        to_struct_array(map(build_column_totals, EVENT_COLUMNS)).alias("columns"),
        F.array(F.bit_xor("hash"), F.sum(F.shiftright("hash", 44))).alias(
            "fingerprint"
        ),
    )


def _deterministic_totals(totals: Row) -> tuple:
    """Return the totals without `price_sum`, whose floating-point rounding depends on row order.

    Prices are still covered by the fingerprint.
    """
    counts = [{**column.asDict(), "price_sum": None} for column in totals.columns]
    return totals.fingerprint, counts
