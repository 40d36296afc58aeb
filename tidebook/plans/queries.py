"""Batch jobs over a snapshot folder. Each runs in a sandbox warehouse and returns its output or a summary of it."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.models import staging, star
from tidebook.plans import backfill, build, load, refresh
from tidebook.plans.checked_load import RejectedReleaseError, validate_and_load
from tidebook.plans.inventory import build_inventory
from tidebook.schema import RAW_TABLES
from tidebook.session import create_report_df, run_concurrently
from tidebook.sources import archive, csv_files, folders, layouts
from tidebook.sources.snapshot import Snapshot
from tidebook.sources.warehouse import Warehouse


class SimulatedInterruption(Exception):
    """Raised to interrupt a refresh when testing restart recovery."""


def _ingest(spark: SparkSession, folder: str, extract: layouts.Extract) -> DataFrame:
    warehouse = Warehouse.sandbox(spark)
    with Snapshot(spark, folder).release(extract) as release:
        load.load_extract(warehouse, release, extract)
    return warehouse.raw(extract.table).read()


def _totals_by_year_and_flow(values_df: DataFrame) -> DataFrame:
    agg_exprs = F.count("*").alias("row_count"), F.sum("value_usd").alias(
        "total_value_usd"
    )
    return values_df.groupBy("trade_year", "trade_flow_code").agg(*agg_exprs)


def ingest_trade_value(spark: SparkSession, folder: str) -> DataFrame:
    """Load the release's value files into a raw table with seven string columns."""
    return _ingest(spark, folder, layouts.VALUE)


def ingest_trade_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Load the release's quantity files into a raw table with seven string columns."""
    return _ingest(spark, folder, layouts.QUANTITY)


def ingest_ref_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Load the release's commodity lookup, inferring the code, name and group columns from each file's header."""
    return _ingest(spark, folder, layouts.COMMODITY)


def ingest_ref_country(spark: SparkSession, folder: str) -> DataFrame:
    """Load the release's country lookup, filling expected columns that are missing from a file with nulls."""
    return _ingest(spark, folder, layouts.COUNTRY)


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the raw tables with the full release and return file, record and row counts per table."""
    snapshot = Snapshot(spark, folder)
    with snapshot.release(*layouts.EXTRACTS) as release:
        return load.summary(
            spark, load.load_release(snapshot.sandbox(*RAW_TABLES), release)
        )


def checked_load(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt a validated load, then retry without the invalid files. Return one row per attempt and table."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox(*RAW_TABLES, copy=True)
    with snapshot.release(*layouts.EXTRACTS) as release, folders.temporary_folder(
        spark, "mended"
    ) as clean_dir:

        def unpack_valid_files(extract: layouts.Extract) -> None:
            rejected_df = csv_files.refused_files(
                spark, load.extract_path(spark, release, extract), extract.layout
            )
            bad_ids_df = folders.materialize(
                rejected_df.select(archive.file_id("file"))
            )
            archive.unpack(
                snapshot.files(extract).join(bad_ids_df, "file_id", "left_anti"),
                f"{clean_dir}/{extract.name}",
            )

        rows = [
            (1, *row) for row in _attempt_checked_load(snapshot, warehouse, release)
        ]
        run_concurrently(spark, unpack_valid_files, layouts.EXTRACTS)
        rows += [
            (2, *row) for row in _attempt_checked_load(snapshot, warehouse, clean_dir)
        ]
    return create_report_df(
        spark,
        rows,
        "attempt int, table_name string, outcome string, bad_files bigint, first_bad_file string, "
        "stored_rows bigint, message string",
    )


def _attempt_checked_load(
    snapshot: Snapshot, warehouse: Warehouse, release: str
) -> list[tuple]:
    outcomes = dict.fromkeys(layouts.EXTRACTS, ("replaced", 0, None, None))
    try:
        validate_and_load(warehouse, release)
    except RejectedReleaseError as error:
        failed = error.extract
        bad_df = snapshot.files(failed).join(
            error.bad_files.select(archive.file_id("file")), "file_id", "left_semi"
        )
        outcomes |= dict.fromkeys(
            layouts.EXTRACTS[layouts.EXTRACTS.index(failed) :],
            ("not_run", None, None, None),
        )
        outcomes[failed] = (
            "failed",
            *bad_df.agg(F.count("*"), F.min("file_name")).first(),
            str(error),
        )
    return [
        (extract.table, *outcome, warehouse.raw(extract.table).read().count(), message)
        for extract, (*outcome, message) in outcomes.items()
    ]


def first_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the release into an empty warehouse and return the row counts of the four raw tables."""
    warehouse = Warehouse.sandbox(spark)
    with Snapshot(spark, folder).release(*layouts.EXTRACTS) as release:
        load.load_release(warehouse, release)
    return build_inventory(warehouse, "raw").select(
        F.col("name").alias("table_name"), "row_count"
    )


def staged_after_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the raw value table behind a published staging view, then aggregate the view by year and flow."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox("raw_trade_value")
    build.publish_staging(warehouse, staging.VALUES)
    with snapshot.release(layouts.VALUE) as release:
        load.load_extract(warehouse, release, layouts.VALUE)
    return _totals_by_year_and_flow(warehouse.staging_view(staging.VALUES.name))


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build both staging views and the three marts from the existing raw tables and return metrics per model."""
    warehouse = Snapshot(spark, folder).sandbox(*RAW_TABLES)
    build.build_all(warehouse)
    return build_inventory(warehouse, "staging", "marts").withColumnRenamed(
        "name", "model"
    )


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard's fact table and two dimension tables, then return the facts joined to the dimensions."""
    warehouse = Snapshot(spark, folder).sandbox(*RAW_TABLES)
    star.build_star(warehouse)
    return star.read_facts_with_dimensions(warehouse)


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly refresh over the previous load and return each table's row count, USD total and failed tests."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox(*RAW_TABLES)
    with snapshot.release(*layouts.EXTRACTS) as release:
        quality_report = refresh.refresh(warehouse, release).quality
    failed_models = F.lit([test.model for test in quality_report.failed]).cast(
        "array<string>"
    )
    return build_inventory(warehouse, "raw", "staging", "marts").select(
        F.col("name").alias("object_name"),
        "layer",
        "row_count",
        "total_value_usd",
        F.size(F.filter(failed_models, lambda model: model == F.col("name")))
        .cast("bigint")
        .alias("failed_tests"),
    )


def refresh_restart(
    spark: SparkSession, folder: str, stop_after: str = refresh.COMBINED
) -> DataFrame:
    """Test recovery by interrupting and resuming a refresh of a populated warehouse. Return the exporters mart."""

    def simulate_interruption(stage: str) -> None:
        if stage == stop_after:
            raise SimulatedInterruption(stage)

    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox(*RAW_TABLES, copy=True)
    build.build_all(warehouse)
    with snapshot.release(*layouts.EXTRACTS) as release:
        with suppress(SimulatedInterruption):
            refresh.refresh(
                warehouse, release, run_id="drill", on_progress=simulate_interruption
            )
        reopened_warehouse = Warehouse.open(spark, warehouse.root, *warehouse.databases)
        refresh.refresh(reopened_warehouse, release, run_id="drill")
    return reopened_warehouse.mart("mart_top_exporters").read()


def backfill_years(
    spark: SparkSession, folder: str, first_year: int = 2020, last_year: int = 2023
) -> DataFrame:
    """Backfill trade values for the given year range from the release, then aggregate the table by year and flow."""
    snapshot = Snapshot(spark, folder)
    with snapshot.release(layouts.VALUE) as release:
        history_table = backfill.backfill(
            snapshot.sandbox("raw_trade_value"), release, first_year, last_year
        )
    return _totals_by_year_and_flow(history_table.read())
