"""Run the streaming jobs on a snapshot folder. Each processes all available input and returns its output table.

`state` is the folder for a job's checkpoint and tables. Passing the same folder again resumes from the
checkpoint. If omitted, the job starts from the beginning in a new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tidebook.sources import archive, layouts
from tidebook.sources.folders import create_scratch_folder
from tidebook.sources.snapshot import Snapshot
from tidebook.streaming.figures import ExportTotalsJob, LatestFiguresJob
from tidebook.streaming.files import ValueFileIngestJob
from tidebook.streaming.monitoring import (
    RevisionAlertsJob,
    UnitPricesJob,
    WeeklyRevisionsJob,
)


def _resolve_source_and_state_paths(
    spark: SparkSession, folder: str, state: str | None
) -> tuple[str, str]:
    return Snapshot(spark, folder).feed(
        "trade_revisions"
    ), state or create_scratch_folder(spark, "stream")


def stream_file_ingest(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Ingest and stage each of the release's value files exactly once, as it lands."""
    state = state or create_scratch_folder(spark, "stream")
    archive.unpack(Snapshot(spark, folder).files(layouts.VALUE), f"{state}/arrivals")
    return ValueFileIngestJob(spark, f"{state}/arrivals", state).catch_up()


def stream_latest_figures(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Maintain a table with the latest revision of each figure."""
    return LatestFiguresJob(
        spark, *_resolve_source_and_state_paths(spark, folder, state)
    ).catch_up()


def stream_export_totals(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Maintain export totals per reporter and year as revisions replace or withdraw figures."""
    raw_values_df = Snapshot(spark, folder).table("raw_trade_value")
    return ExportTotalsJob(
        spark, *_resolve_source_and_state_paths(spark, folder, state), raw_values_df
    ).catch_up()


def stream_weekly_revisions(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Count revisions, withdrawals and late arrivals per issue week, dataset and reporter."""
    return WeeklyRevisionsJob(
        spark, *_resolve_source_and_state_paths(spark, folder, state)
    ).catch_up()


def stream_unit_prices(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Join value and quantity revisions issued at most an hour apart, emitting a unit price once both arrive."""
    return UnitPricesJob(
        spark, *_resolve_source_and_state_paths(spark, folder, state)
    ).catch_up()


def stream_revision_alerts(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Emit an alert for each revision that at least doubles or halves a loaded trade value."""
    raw_values_df = Snapshot(spark, folder).table("raw_trade_value")
    return RevisionAlertsJob(
        spark, *_resolve_source_and_state_paths(spark, folder, state), raw_values_df
    ).catch_up()
