"""Revision jobs that run on a snapshot folder. Jobs that modify tables write to a sandbox warehouse."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.models import staging
from tidebook.operators.combine import stack
from tidebook.plans.build import build_all
from tidebook.revisions import history, merge
from tidebook.schema import RAW_TABLES
from tidebook.sources import layouts
from tidebook.sources.csv_files import select_loadable_rows
from tidebook.sources.snapshot import Snapshot
from tidebook.sources.warehouse import Warehouse

REPORTING_DAYS = (date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 1))


def merge_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge updates, late-arriving records and deletes into both raw trade tables, and return their rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox(*[model.source for model in staging.MODELS], copy=True)
    merge.merge_into_raw(warehouse, snapshot.table("trade_revisions"))
    return stack(
        warehouse.raw(model.source)
        .read()
        .select(F.lit(model.dataset).alias("dataset"), "*")
        for model in staging.MODELS
    )


def merge_commodity_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the release's commodity list into the lookup table and return each code's merge state."""
    snapshot = Snapshot(spark, folder)
    release_df = select_loadable_rows(snapshot.records(layouts.COMMODITY))
    return merge.merge_commodities(
        snapshot.sandbox("ref_commodity", copy=True), release_df
    ).read()


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts, refresh only the revised year partitions, and return the price mart."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox(*RAW_TABLES)
    build_all(warehouse)
    merge.update_marts(warehouse, snapshot.table("trade_revisions"))
    return warehouse.mart("mart_price_trends").read()


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every version of each revised record with its validity interval."""
    versions_df = history.versions(Snapshot(spark, folder).table("trade_revisions"))
    return (
        Warehouse.sandbox(spark).staging("revision_history").replace(versions_df).read()
    )


def exports_as_known(
    spark: SparkSession, folder: str, days: Collection[date] = REPORTING_DAYS
) -> DataFrame:
    """Return point-in-time yearly export totals as of each date in `days`."""
    snapshot = Snapshot(spark, folder)
    return history.get_exports_as_of(
        snapshot.table("raw_trade_value"), snapshot.table("trade_revisions"), days
    )
