"""Entry points for running each analysis against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.analytics import growth, markets, prices, structure
from tidebook.analytics.price_levels import ITERATIONS, compute_price_levels
from tidebook.models.queries import exports, trade, trusted_rows, world_prices
from tidebook.sources import layouts
from tidebook.sources.csv_files import select_loadable_rows
from tidebook.sources.snapshot import Snapshot


def market_leaders_by_decade(
    spark: SparkSession, folder: str, top_n: int = markets.TOP_EXPORTER_COUNT
) -> DataFrame:
    """Return the top exporting countries per commodity and decade."""
    return markets.get_top_exporters_by_decade(
        exports(spark, folder, "country_name", "commodity_name"), top_n
    )


def exporter_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank exporting countries per year, with their world share and previous-year rank."""
    return markets.rank_exporters_by_year(exports(spark, folder, "country_name"))


def trade_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's yearly exports, re-exports, imports and trade balance."""
    return markets.compute_trade_balances(trade(spark, folder, "country_name"))


def world_flow_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare shipped and imported value per commodity and year to detect under-reporting."""
    return markets.compute_flow_gaps(trade(spark, folder))


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure exporter concentration per commodity and year."""
    return markets.compute_concentration(
        exports(spark, folder, "country_name", "commodity_name")
    )


def commodity_pareto(
    spark: SparkSession, folder: str, core_share: float = markets.CORE_SHARE
) -> DataFrame:
    """Rank commodities by export value and flag those needed to reach `core_share` of the total."""
    return markets.compute_pareto(exports(spark, folder), core_share)


def comparative_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revealed comparative advantage per country, commodity and year."""
    return structure.compute_comparative_advantage(exports(spark, folder))


def export_rivals(spark: SparkSession, folder: str) -> DataFrame:
    """Identify competing countries by the similarity of their export mixes in each decade."""
    return structure.compute_export_similarity(exports(spark, folder))


def export_complexity(
    spark: SparkSession, folder: str, year: int = 2022, iterations: int = 10
) -> DataFrame:
    """Score exporter diversity and commodity ubiquity using the method of reflections."""
    return structure.compute_complexity(exports(spark, folder), year, iterations)


def commodity_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group commodity codes that share names across the reference table and release, since marts aggregate by name."""
    snapshot = Snapshot(spark, folder)
    release_df = select_loadable_rows(snapshot.records(layouts.COMMODITY))
    return structure.find_commodity_families(
        snapshot.table("ref_commodity").unionByName(release_df)
    )


def export_growth_sources(
    spark: SparkSession, folder: str, start_year: int = 2010, end_year: int = 2022
) -> DataFrame:
    """Decompose each country's export growth between two years into price, volume, new and dropped commodities."""
    return growth.decompose_growth(
        exports(spark, folder, "country_name"), start_year, end_year
    )


def export_trends(
    spark: SparkSession, folder: str, min_years: int = growth.MIN_YEARS
) -> DataFrame:
    """Fit a long-run export growth rate per country and commodity."""
    return growth.fit_trends(exports(spark, folder), min_years)


def export_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each country's survival curve for newly exported commodities."""
    return growth.survival(exports(spark, folder))


def price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the year-on-year volatility of each commodity's world price."""
    return prices.volatility(world_prices(spark, folder))


def price_year_on_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each world price with its previous-year value, five-year rolling average and running peak."""
    return prices.compute_year_on_year(world_prices(spark, folder))


def long_run_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the volume-weighted price across all years, per commodity and flow."""
    return prices.compute_long_run_prices(trade(spark, folder, "commodity_name"))


def chained_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chained export price index per species group, controlling for changes in commodity mix."""
    return prices.compute_chained_index(exports(spark, folder, "isscaap_group"))


def country_price_levels(
    spark: SparkSession, folder: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each country's yearly export price level, adjusted for commodity mix."""
    return compute_price_levels(exports(spark, folder), iterations)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of unit price per species group, flow and year."""
    return prices.estimate_quantiles(trusted_rows(spark, folder))


def unit_price_outliers(
    spark: SparkSession,
    folder: str,
    factor: float = prices.OUTLIER_FACTOR,
    min_peers: int = prices.MIN_PEERS,
) -> DataFrame:
    """Find unit price outliers within each commodity and year, usually caused by unit-of-measure errors."""
    return prices.find_outliers(trusted_rows(spark, folder), factor, min_peers)


def fill_missing_tonnes(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing quantities from the last known price in the same series."""
    return prices.impute_tonnes_from_last_price(trusted_rows(spark, folder))
