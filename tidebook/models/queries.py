"""Run each model, and each intermediate step of the wide mart, against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.columns import name_contains
from tidebook.models import marts, staging
from tidebook.models.totals import NAME_COLUMNS, prefilter_by_product, trade_totals
from tidebook.operators.ordering import write_sorted
from tidebook.plans.build import publish_staging
from tidebook.schema import EXPORT, TRADE_KEY
from tidebook.sources.folders import create_scratch_folder
from tidebook.sources.snapshot import Snapshot
from tidebook.sources.warehouse import Warehouse


def trade(
    spark: SparkSession,
    folder: str,
    *lookup_cols: str,
    product: str | None = None,
    flow: str | None = None,
) -> DataFrame:
    """Aggregate the snapshot's trusted trade by key and add `lookup_cols`, optionally filtering by product or flow."""
    raw = Snapshot(spark, folder).raw_tables()
    if product is None:
        return trade_totals(raw, *lookup_cols, flow=flow)
    totals_df = trade_totals(
        prefilter_by_product(raw, product), "commodity_name", *lookup_cols, flow=flow
    )
    return totals_df.where(name_contains(product))


def exports(
    spark: SparkSession, folder: str, *lookup_cols: str, product: str | None = None
) -> DataFrame:
    """Return the `trade` totals for exports only."""
    return trade(spark, folder, *lookup_cols, product=product, flow=EXPORT)


def trusted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide mart's official and estimated rows without materializing them."""
    return marts.filter_trusted(
        marts.trade_combined(Snapshot(spark, folder).raw_tables())
    )


def world_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price mart's rows without materializing them."""
    return marts.price_trends(trade(spark, folder, "commodity_name", "isscaap_group"))


def _publish_staging_view(
    snapshot: Snapshot, model: staging.StagingModel, strict: bool
) -> DataFrame:
    warehouse = snapshot.sandbox(model.source)
    publish_staging(warehouse, model, strict)
    return warehouse.staging_view(model.name)


def stg_trade_value(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Publish typed trade values in USD, with a quality label, as a view over the raw table."""
    return _publish_staging_view(Snapshot(spark, folder), staging.VALUES, strict)


def stg_trade_quantity(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Publish typed trade quantities in tonnes as a view over the raw table."""
    return _publish_staging_view(Snapshot(spark, folder), staging.QUANTITIES, strict)


def mart_trade_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the wide mart: each trade value with its quantity, unit price, country and commodity."""
    mart_df = marts.trade_combined_by_year(Snapshot(spark, folder).raw_tables())
    return (
        Warehouse.sandbox(spark)
        .mart("mart_trade_combined")
        .replace(mart_df, arranged=True)
        .read()
    )


def mart_top_exporters(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the exporters mart: value, tonnes and mean unit price by country, commodity and year."""
    mart_df = marts.top_exporters(exports(spark, folder, *NAME_COLUMNS))
    return Warehouse.sandbox(spark).mart("mart_top_exporters").replace(mart_df).read()


def mart_price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the price mart: the volume-weighted world price by year, commodity and flow."""
    return (
        Warehouse.sandbox(spark)
        .mart("mart_price_trends")
        .replace(world_prices(spark, folder))
        .read()
    )


def mart_price_trends_sorted(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Write the price mart to a new folder, sorted by year and commodity, and return it with row numbers."""
    destination = (
        destination or f"{create_scratch_folder(spark, 'delivery')}/price_trends"
    )
    return write_sorted(
        world_prices(spark, folder), marts.PRICE_TRENDS_KEY, destination
    )


def values_with_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged values joined to their quantities, before any fan-out from lookup joins."""
    raw = Snapshot(spark, folder).raw_tables()
    return marts.with_quantity(
        staging.VALUES.rows(raw.value), staging.QUANTITIES.rows(raw.quantity)
    )


def values_with_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged values with the reporting country's name and ISO code."""
    raw = Snapshot(spark, folder).raw_tables()
    return marts.with_country(staging.VALUES.rows(raw.value), raw.country)


def values_with_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged values with the commodity's name and species group."""
    raw = Snapshot(spark, folder).raw_tables()
    return marts.with_commodity(staging.VALUES.rows(raw.value), raw.commodity)


def unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price in USD per tonne for every record that has both a value and a quantity."""
    priced_df = values_with_quantity(spark, folder).where(
        F.col("quantity_tonnes").isNotNull()
    )
    return priced_df.select(
        *TRADE_KEY, "value_usd", "quantity_tonnes", "unit_price_usd_per_tonne"
    )
