"""Build the models: publish the staging views and write the marts in dependency order."""

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from tidebook.functions.sql_text import identifier
from tidebook.models import marts, staging
from tidebook.session import run_concurrently
from tidebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_staging(
    warehouse: Warehouse, model: staging.StagingModel, strict: bool = False
) -> None:
    """Publish a staging view and a companion `<name>_unreadable` view of the rows it cannot parse.

    Both query the raw table directly, so they store no data and are never stale.
    """
    source = warehouse.raw(model.source)
    source.attach()
    views = {
        model.name: model.query(source.full_name, strict),
        f"{model.name}_unreadable": staging.build_unparseable_query(source.full_name),
    }
    for name, query in views.items():
        view = identifier(warehouse.staging_database, name)
        # CREATE OR REPLACE drops the view first, which would make it briefly unavailable to readers.
        command = "ALTER" if warehouse.spark.catalog.tableExists(view) else "CREATE"
        warehouse.spark.sql(f"{command} VIEW {view} AS {query}")


def build_combined(warehouse: Warehouse, strict: bool = False, label: str = "") -> None:
    """Publish both staging views and overwrite the wide mart, unless it was already written under `label`."""
    for model in staging.MODELS:
        publish_staging(warehouse, model, strict)
    _write_mart(
        warehouse, "mart_trade_combined", partial(_compute_combined, warehouse), label
    )


def build_summaries(warehouse: Warehouse, label: str = "") -> None:
    """Rebuild both summary marts from the materialized wide mart, so that its joins run only once."""

    def build_summary(name: str) -> None:
        _write_mart(warehouse, name, partial(_compute_summary, warehouse, name), label)

    run_concurrently(warehouse.spark, build_summary, marts.SUMMARIES)


def build_all(warehouse: Warehouse, strict: bool = False) -> None:
    """Build all five models from the stored raw tables. With `strict`, an unparseable number fails the run."""
    build_combined(warehouse, strict)
    build_summaries(warehouse)


def rebuild_years(warehouse: Warehouse, years: Collection[int]) -> None:
    """Rebuild the given years of all three marts from the stored raw tables; no mart row depends on another year."""

    def rebuild_summary(name: str) -> None:
        warehouse.mart(name).replace_years(
            _compute_summary(warehouse, name), years, arranged=True
        )

    raw = warehouse.raw_tables().where(staging.in_years(years))
    warehouse.mart("mart_trade_combined").replace_years(
        marts.trade_combined_by_year(raw), years, arranged=True
    )
    run_concurrently(warehouse.spark, rebuild_summary, marts.SUMMARIES)


def _compute_combined(warehouse: Warehouse) -> DataFrame:
    values, quantities = (
        warehouse.staging_view(model.name) for model in staging.MODELS
    )
    countries, commodities = (
        warehouse.raw(name).read() for name in ("ref_country", "ref_commodity")
    )
    return marts.combine_by_year(values, quantities, countries, commodities)


def _compute_summary(warehouse: Warehouse, name: str) -> DataFrame:
    return marts.summarize_by_year(name, warehouse.mart("mart_trade_combined").read())


def _write_mart(
    warehouse: Warehouse, name: str, compute_mart: Callable[[], DataFrame], label: str
) -> None:
    table = warehouse.mart(name)
    if table.resume(label):
        log.info("%s: kept from an earlier attempt", name)
    else:
        table.replace(compute_mart(), label, arranged=True)
        log.info("%s: replaced", name)
