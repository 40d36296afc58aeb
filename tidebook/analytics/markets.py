"""Market analyses: top exporters, rankings, trade balances and concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.analytics.exports import aggregate_export_values
from tidebook.functions.columns import (
    decade,
    flow_is,
    is_known_flow,
    desc_rounded,
    zero_if_null,
    all_not_null,
    sum_where,
    previous_year_value,
    yearly_window,
)
from tidebook.operators.ordering import with_running_totals
from tidebook.schema import EXPORT, IMPORT, REEXPORT

TOP_EXPORTER_COUNT = 5
CORE_SHARE = 0.8


def _rank_exporters(trade_df: DataFrame, *market_keys: str) -> DataFrame:
    """Return export value, market `share` and rank (`place`) per market and country, excluding null country names."""
    market_window = Window.partitionBy(*market_keys)
    return aggregate_export_values(trade_df, *market_keys, "country_name").withColumns(
        {
            "share": F.col("export_value_usd")
            / F.sum("export_value_usd").over(market_window),
            "place": F.row_number().over(
                market_window.orderBy(desc_rounded("export_value_usd"), "country_name")
            ),
        }
    )


def get_top_exporters_by_decade(
    trade_df: DataFrame, top_n: int = TOP_EXPORTER_COUNT
) -> DataFrame:
    """Return the `top_n` largest exporters per commodity and decade, with their share of the total market."""
    market_keys = ["commodity_name", "decade"]
    top_df = _rank_exporters(
        trade_df.withColumn("decade", decade()), *market_keys
    ).where(F.col("place") <= top_n)
    return top_df.select(
        *market_keys,
        "country_name",
        "place",
        "export_value_usd",
        F.col("share").alias("market_share")
    )


def rank_exporters_by_year(trade_df: DataFrame) -> DataFrame:
    """Return each exporter's yearly rank and world share, along with its previous-year rank."""
    previous_rank = previous_year_value("place", yearly_window("country_name"))
    ranked_df = _rank_exporters(trade_df, "trade_year").withColumnRenamed(
        "share", "world_share"
    )
    return ranked_df.withColumn("previous_place", previous_rank)


def compute_concentration(trade_df: DataFrame) -> DataFrame:
    """Measure supply risk per commodity and year with the Herfindahl-Hirschman index and top-three exporter share."""
    market_keys = ["commodity_name", "trade_year"]
    return (
        _rank_exporters(trade_df, *market_keys)
        .groupBy(market_keys)
        .agg(
            F.count("*").alias("exporter_count"),
            F.sum("export_value_usd").alias("export_value_usd"),
            F.sum(F.col("share") * F.col("share")).alias("hhi"),
            sum_where(F.col("place") <= 3, "share").alias("top3_share"),
        )
    )


def compute_trade_balances(trade_df: DataFrame) -> DataFrame:
    """Compute each country's yearly flow totals and trade balance (exports plus re-exports minus imports)."""
    flow_codes = {"export_usd": EXPORT, "reexport_usd": REEXPORT, "import_usd": IMPORT}
    return (
        trade_df.where(is_known_flow() & all_not_null("country_name", "trade_year"))
        .groupBy("country_name", "trade_year")
        .agg(
            *[
                zero_if_null(sum_where(flow_is(code))).alias(name)
                for name, code in flow_codes.items()
            ]
        )
        .withColumn(
            "balance_usd",
            F.col("export_usd") + F.col("reexport_usd") - F.col("import_usd"),
        )
    )


def compute_flow_gaps(trade_df: DataFrame) -> DataFrame:
    """Compare reported global exports and re-exports with reported global imports, per commodity and year."""
    market_keys = ["commodity_fao_code", "trade_year"]
    country_totals_df = (
        trade_df.where(is_known_flow() & all_not_null(*market_keys))
        .groupBy(*market_keys, "country_un_code")
        .agg(
            sum_where(flow_is(EXPORT, REEXPORT)).alias("shipped"),
            sum_where(flow_is(IMPORT)).alias("imported"),
        )
    )
    return (
        country_totals_df.groupBy(market_keys)
        .agg(
            zero_if_null(F.sum("shipped")).alias("shipped_usd"),
            zero_if_null(F.sum("imported")).alias("imported_usd"),
            F.count_if(all_not_null("country_un_code", "shipped")).alias("shippers"),
            F.count_if(all_not_null("country_un_code", "imported")).alias("importers"),
        )
        .withColumn("import_ratio", F.try_divide("imported_usd", "shipped_usd"))
    )


def compute_pareto(trade_df: DataFrame, core_share: float = CORE_SHARE) -> DataFrame:
    """Rank commodities by descending export value and flag those needed to reach `core_share` of the total."""
    running_totals_df = with_running_totals(
        aggregate_export_values(trade_df, "commodity_fao_code"),
        [desc_rounded("export_value_usd"), "commodity_fao_code"],
        {"commodities": F.lit(1), "usd": F.col("export_value_usd")},
    )
    rank = F.col("commodities_before") + 1
    preceding_usd = F.col("usd_before")
    total_usd = F.col("usd_total")
    cumulative_share = F.least(
        (preceding_usd + F.col("export_value_usd")) / total_usd, F.lit(1.0)
    )
    return running_totals_df.select(
        "commodity_fao_code",
        "export_value_usd",
        rank.alias("place"),
        F.when(rank == F.col("commodities_total"), 1.0)
        .otherwise(cumulative_share)
        .alias("cumulative_share"),
        (preceding_usd / total_usd < core_share).alias("is_core"),
    )
