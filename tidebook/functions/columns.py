"""Common predicates, aggregates and labels for the trade models and reports."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidebook.schema import EXPORT, FLOW_LABELS, TRUSTED_FLAGS


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so downstream filters do not re-evaluate it.

    Spark inlines a plain expression into every filter that references it, but never pushes those filters below the
    generator.
    """
    return F.explode(F.array(expression))


def all_not_null(*columns: str) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(map(F.isnotnull, columns))


def flow_is(*codes: str) -> Column:
    """Return true where the trade flow code exactly matches one of `codes`."""
    return F.col("trade_flow_code").isin(*codes)


def is_export() -> Column:
    """Return true for exports, excluding re-exports, which are a separate flow."""
    return flow_is(EXPORT)


def is_known_flow() -> Column:
    """Return true for exports, imports and re-exports."""
    return flow_is(*FLOW_LABELS)


def is_trusted() -> Column:
    """Return true for records flagged as official or estimated."""
    return F.col("data_quality_flag").isin(*TRUSTED_FLAGS)


def name_contains(substring: str, column: str = "commodity_name") -> Column:
    """Return true where the name column contains `substring`, ignoring case and word boundaries."""
    return F.lower(column).contains(substring.lower())


def flow_label() -> Column:
    """Map the trade flow code to its label, falling back to the code itself if it is unknown."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN '{label}'" for code, label in FLOW_LABELS.items()
    )
    return F.expr(f"CASE trade_flow_code {when_clauses} ELSE trade_flow_code END")


def decade() -> Column:
    """Round `trade_year` down to the first year of its decade."""
    return F.try_subtract("trade_year", F.pmod("trade_year", F.lit(10)))


def desc_rounded(column: str) -> Column:
    """Sort descending after rounding to two decimals, so floating-point summation order does not affect ranks."""
    return F.round(column, 2).desc()


def sum_where(condition: Column, column: str = "value_usd") -> Column:
    """Sum the column over rows matching the condition, returning null if none match."""
    return F.sum(F.when(condition, F.col(column)))


def copies(df: DataFrame) -> Column:
    """Return the number of mart rows each row represents: `row_count` if that column exists, otherwise 1."""
    return F.col("row_count") if "row_count" in df.columns else F.lit(1).cast("bigint")


def count_mart_rows(df: DataFrame, condition: Column) -> Column:
    """Count the mart rows matching the condition."""
    return F.coalesce(F.sum(F.when(condition, copies(df))), F.lit(0))


def zero_if_null(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0.0))


def weighted_price() -> Column:
    """Compute the volume-weighted average price in USD per tonne. Expects rows with non-null quantities."""
    return F.try_divide(F.sum("value_usd"), F.sum("quantity_tonnes"))


def yearly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by year, for rows already aggregated per year.

    Commodity columns go first because Spark sorts fastest when the leading column has high cardinality.
    """
    return Window.partitionBy(
        sorted(keys, key=lambda name: not name.startswith("commodity"))
    ).orderBy("trade_year")


def previous_year_value(column: str, window: WindowSpec) -> Column:
    """Return the column's value for the previous calendar year in a `yearly_window`, or null if that year is absent."""
    is_consecutive = F.lag("trade_year").over(window) + 1 == F.col("trade_year")
    return F.when(is_consecutive, F.lag(column).over(window))
