"""Revision history (SCD Type 2) and point-in-time export totals."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.columns import is_export
from tidebook.functions.dates import utc_date
from tidebook.models import staging
from tidebook.operators.ordering import with_running_totals
from tidebook.operators.skew import HOT_GROUP_ROWS, join_summary, split_hot_groups
from tidebook.revisions.rules import (
    FIGURE_KEY,
    PRECEDENCE,
    is_upsert,
    filter_valid_revisions,
    get_latest_revisions,
)
from tidebook.schema import RAW_KEY

_VERSION_COLUMNS = ["revision_id", *FIGURE_KEY, "change_kind", "status", "value"]


def versions(revisions: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Deduplicate revisions and assign version numbers and validity intervals per record key."""
    valid_df = filter_valid_revisions(revisions).select(*_VERSION_COLUMNS, "issued_at")
    regular_df, skewed_df = split_hot_groups(valid_df, FIGURE_KEY, hot_rows)
    window = Window.partitionBy(FIGURE_KEY).orderBy(PRECEDENCE)
    versioned_df = (
        regular_df.repartition(*FIGURE_KEY)
        .distinct()
        .withColumns(
            {
                "version_no": F.row_number().over(window),
                "valid_to": F.lead("issued_at").over(window),
            }
        )
    )
    if skewed_df is not None:
        versioned_df = versioned_df.unionByName(
            _number_versions_distributed(skewed_df.distinct())
        )
    return versioned_df.select(
        *_VERSION_COLUMNS,
        "version_no",
        F.col("issued_at").alias("valid_from"),
        "valid_to",
        (F.col("valid_to").isNull() & is_upsert()).alias("is_current"),
    )


def _number_versions_distributed(revisions: DataFrame) -> DataFrame:
    counts_df = with_running_totals(
        revisions, PRECEDENCE, {"versions": F.lit(1)}, FIGURE_KEY
    )
    versioned_df = counts_df.select(
        *revisions.columns,
        (F.col("versions_before") + 1).cast("int").alias("version_no"),
    )
    next_versions_df = versioned_df.select(
        *FIGURE_KEY,
        (F.col("version_no") - 1).alias("version_no"),
        F.col("issued_at").alias("valid_to"),
    )
    return versioned_df.join(next_versions_df, [*FIGURE_KEY, "version_no"], "left")


def get_exports_as_of(
    raw_values: DataFrame, revisions: DataFrame, as_of_dates: Collection[date]
) -> DataFrame:
    """Return yearly export totals as of the start of each date (UTC), using only revisions received before then.

    The raw table is scanned once for all dates: a raw row is included until the first revision for its key arrives.
    """
    as_of_date = F.explode(F.lit(sorted(set(as_of_dates))).cast("array<date>"))
    has_arrived = F.coalesce(F.col("arrived_on") < F.col("known_on"), F.lit(False))
    aggregates = F.count("*").alias("row_count"), F.sum("value_usd").alias(
        "export_value_usd"
    )

    changes_df = (
        filter_valid_revisions(revisions, staging.VALUES)
        .where(is_export())
        .withColumn("arrived_on", utc_date("received_at"))
    )
    first_arrivals_df = changes_df.groupBy(RAW_KEY).agg(
        F.min("arrived_on").alias("arrived_on")
    )
    unrevised_df = (
        join_summary(
            staging.trusted_exports(raw_values, "period"),
            first_arrivals_df,
            RAW_KEY,
            "left",
        )
        .groupBy("trade_year", "arrived_on")
        .agg(*aggregates)
        .withColumn("known_on", as_of_date)
        .where(~has_arrived)
        .drop("arrived_on")
    )
    upserts_df = get_latest_revisions(
        changes_df.withColumn("known_on", as_of_date).where(has_arrived), "known_on"
    ).where(is_upsert())
    revised_df = (
        staging.trusted_exports(upserts_df, "known_on")
        .groupBy("known_on", "trade_year")
        .agg(*aggregates)
    )
    return (
        revised_df.unionByName(unrevised_df)
        .groupBy("known_on", "trade_year")
        .agg(*[F.sum(name).alias(name) for name in ("row_count", "export_value_usd")])
    )
