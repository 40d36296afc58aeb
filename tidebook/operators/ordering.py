"""Row numbers and running totals for data too large for a single task.

An unpartitioned window, or a window over a hot key, runs in a single task. These functions instead write the rows
to sorted, range-partitioned files, process each file independently, and combine the results using per-file
offsets. Writing the files also pins the range boundaries, so they stay the same across task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidebook.sources.folders import materialize

_FILE_COLUMN = "range_file"


def write_sorted(
    df: DataFrame, order_by: Sequence[Column | str], path: str
) -> DataFrame:
    """Write sorted rows to a new directory, in file name order, and return them with a 1-based `row_no`."""
    df.orderBy(*order_by).write.parquet(path)
    sorted_df = df.sparkSession.read.schema(df.schema).parquet(path)
    indexed_df = sorted_df.select(
        "*",
        F.col("_metadata.file_name").alias(_FILE_COLUMN),
        F.col("_metadata.row_index"),
    )
    file_offset = _sum_before(F.col("count"), Window.orderBy(_FILE_COLUMN))
    offsets = (
        indexed_df.groupBy(_FILE_COLUMN)
        .count()
        .select(_FILE_COLUMN, file_offset.alias("earlier_rows"))
    )
    row_no = F.col("earlier_rows") + F.col("row_index") + 1
    return indexed_df.join(materialize(offsets), _FILE_COLUMN).select(
        *df.columns, row_no.alias("row_no")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `<name>_before` (sum over preceding rows) and `<name>_total` (sum over all rows) for each measure.

    If `keys` are given, the sums are computed per group. Keys must be non-null and `order_by` must have no ties.
    """
    sorted_df = materialize(df.orderBy(*keys, *order_by)).withColumn(
        _FILE_COLUMN, F.col("_metadata.file_name")
    )
    file_totals = sorted_df.groupBy(*keys, _FILE_COLUMN).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    group_window = Window.partitionBy(*keys)
    offsets = file_totals.select(
        *keys,
        _FILE_COLUMN,
        *[
            _sum_before(F.col(name), group_window.orderBy(_FILE_COLUMN)).alias(
                f"{name}_before"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )
    file_window = Window.partitionBy(*keys, _FILE_COLUMN).orderBy(*order_by)
    running_totals = {
        f"{name}_before": F.col(f"{name}_before") + _sum_before(measure, file_window)
        for name, measure in measures.items()
    }
    return (
        sorted_df.join(offsets, [*keys, _FILE_COLUMN])
        .withColumns(running_totals)
        .drop(_FILE_COLUMN)
    )


def _sum_before(measure: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(measure).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
