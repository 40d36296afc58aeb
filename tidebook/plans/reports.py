"""Write quality reports, dashboard tables and analyses to the marts database for downstream consumers."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tidebook.analytics import growth, markets, prices, structure
from tidebook.analytics.price_levels import compute_price_levels
from tidebook.models import marts, staging
from tidebook.quality import figures, rules
from tidebook.serving import dashboard
from tidebook.session import run_concurrently
from tidebook.sources.tables import Table
from tidebook.sources.warehouse import Warehouse


class WarehouseLayers:
    """The raw, staging and mart DataFrames used as report inputs."""

    def __init__(self, warehouse: Warehouse):
        self.raw = warehouse.raw_tables()
        self.values = staging.VALUES.rows(self.raw.value)
        self.quantities = staging.QUANTITIES.rows(self.raw.quantity)
        self.marts = warehouse.marts()
        self.trade = marts.filter_trusted(self.marts["mart_trade_combined"])


REPORTS: dict[str, Callable[[WarehouseLayers], DataFrame]] = {
    "dq_failing_rows": lambda layers: rules.failing_rows(layers.marts),
    "duplicate_key_fanout": lambda layers: figures.find_duplicate_keys(
        layers.values, layers.quantities
    ),
    "lookup_audit": lambda layers: figures.find_lookup_issues(
        layers.values, layers.raw.country, layers.raw.commodity
    ),
    "value_quantity_coverage": lambda layers: figures.coverage(
        layers.values, layers.quantities
    ),
    "mart_reconciliation": lambda layers: figures.reconcile_exports(
        layers.values, layers.marts
    ),
    "quality_flag_mix": lambda layers: figures.compute_flag_distribution(layers.values),
    "series_gaps": lambda layers: figures.find_year_gaps(layers.values),
    "unit_price_outliers": lambda layers: prices.find_outliers(layers.trade),
    "fill_missing_tonnes": lambda layers: prices.impute_tonnes_from_last_price(
        layers.trade
    ),
    "dashboard_cube": lambda layers: dashboard.cube(layers.trade, layers.raw.country),
    "market_leaders_by_decade": lambda layers: markets.get_top_exporters_by_decade(
        layers.trade
    ),
    "exporter_rankings": lambda layers: markets.rank_exporters_by_year(layers.trade),
    "trade_balance": lambda layers: markets.compute_trade_balances(layers.trade),
    "world_flow_gap": lambda layers: markets.compute_flow_gaps(layers.trade),
    "market_concentration": lambda layers: markets.compute_concentration(layers.trade),
    "commodity_pareto": lambda layers: markets.compute_pareto(layers.trade),
    "comparative_advantage": lambda layers: structure.compute_comparative_advantage(
        layers.trade
    ),
    "export_rivals": lambda layers: structure.compute_export_similarity(layers.trade),
    "export_trends": lambda layers: growth.fit_trends(layers.trade),
    "export_survival": lambda layers: growth.survival(layers.trade),
    "price_volatility": lambda layers: prices.volatility(
        layers.marts["mart_price_trends"]
    ),
    "price_year_on_year": lambda layers: prices.compute_year_on_year(
        layers.marts["mart_price_trends"]
    ),
    "chained_price_index": lambda layers: prices.compute_chained_index(layers.trade),
    "country_price_levels": lambda layers: compute_price_levels(layers.trade),
    "approx_price_quantiles": lambda layers: prices.estimate_quantiles(layers.trade),
}


def store_reports(warehouse: Warehouse, names: Iterable[str]) -> list[Table]:
    """Build each named report and overwrite its table in the marts database."""
    layers = WarehouseLayers(warehouse)
    builders = {name: REPORTS[name] for name in names}
    return run_concurrently(
        warehouse.spark,
        lambda name: warehouse.mart(name).replace(builders[name](layers)),
        builders,
    )
