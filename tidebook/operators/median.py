"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.operators.ordering import with_running_totals
from tidebook.operators.skew import HOT_GROUP_ROWS, split_hot_groups
from tidebook.sources.folders import materialize


def with_group_median(
    df: DataFrame, keys: Sequence[str], column: str, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Add each group's row count (`group_rows`) and exact median of `column` (`group_median`).

    Spark's median buffers a whole group in memory, so groups with more than `hot_rows` rows use a distributed
    sort and cumulative counts instead. The keys and `column` must be non-null.
    """
    regular_df, hot_df = split_hot_groups(df, keys, hot_rows)
    group_window = Window.partitionBy(*keys)
    result = regular_df.withColumns(
        {
            "group_rows": F.count("*").over(group_window),
            "group_median": F.median(column).over(group_window),
        }
    )
    if hot_df is None:
        return result
    return result.unionByName(
        hot_df.join(materialize(_medians_by_counting(hot_df, keys, column)), list(keys))
    )


def _medians_by_counting(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    counts = with_running_totals(
        df.groupBy(*keys, column).count(), [column], {"rows": F.col("count")}, keys
    )
    offset = F.col("rows_before")
    total = F.col("rows_total")

    def value_at(index: Column) -> Column:
        return F.max(
            F.when((offset <= index) & (index < offset + F.col("count")), F.col(column))
        )

    lower = value_at(F.shiftright(total - 1, 1))
    upper = value_at(F.shiftright(total, 1))
    return counts.groupBy(*keys).agg(
        F.max(total).alias("group_rows"), (lower / 2 + upper / 2).alias("group_median")
    )
