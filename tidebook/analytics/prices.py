"""Price analyses: volatility, indices, quantiles and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.analytics.exports import aggregate_export_prices
from tidebook.functions.columns import (
    is_known_flow,
    all_not_null,
    weighted_price,
    previous_year_value,
    yearly_window,
)
from tidebook.operators.median import with_group_median
from tidebook.operators.skew import join_summary
from tidebook.schema import SERIES_KEY, TRADE_KEY
from tidebook.sources.folders import materialize

OUTLIER_FACTOR = 10.0
MIN_PEERS = 5

# Volatility below this threshold is floating-point noise from a constant year-on-year ratio.
_VOLATILITY_TOLERANCE = 1e-9
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_PRICE_SERIES_KEY = ["commodity_name", "isscaap_group", "trade_flow_label"]
_UNIT_PRICE = "unit_price_usd_per_tonne"


def _with_price_ratios(price_trends_df: DataFrame) -> DataFrame:
    """Add `price` and `step`, the ratio of the price to that of the previous calendar year."""
    series_window = yearly_window(*_PRICE_SERIES_KEY)
    prices_df = price_trends_df.where(all_not_null("trade_year")).withColumnRenamed(
        "global_avg_price_usd_per_tonne", "price"
    )
    return prices_df.withColumn(
        "step", F.try_divide("price", previous_year_value("price", series_window))
    )


def volatility(price_trends_df: DataFrame) -> DataFrame:
    """Compute the standard deviation of annual log returns for each world price series with at least two returns."""
    stddev = F.stddev_samp(F.log("step"))
    return (
        _with_price_ratios(price_trends_df)
        .groupBy(_PRICE_SERIES_KEY)
        .agg(
            F.count("step").alias("step_count"),
            F.when(stddev < _VOLATILITY_TOLERANCE, 0.0)
            .otherwise(stddev)
            .alias("volatility"),
            F.min("step").alias("min_step"),
            F.max("step").alias("max_step"),
        )
        .where(F.col("step_count") >= 2)
    )


def compute_year_on_year(price_trends_df: DataFrame) -> DataFrame:
    """Compute each world price's year-on-year ratio, five-year rolling weighted average and ratio to running peak."""
    series_window = yearly_window(*_PRICE_SERIES_KEY)
    rolling_window = series_window.rangeBetween(-4, 0)
    five_year_price = F.sum("global_total_value_usd").over(rolling_window) / F.sum(
        "global_total_tonnes"
    ).over(rolling_window)
    return _with_price_ratios(price_trends_df).select(
        *_PRICE_SERIES_KEY,
        "trade_year",
        "price",
        F.col("step").alias("previous_year_ratio"),
        five_year_price.alias("five_year_price"),
        F.try_divide("price", F.max("price").over(series_window)).alias("peak_ratio"),
    )


def compute_long_run_prices(trade_df: DataFrame) -> DataFrame:
    """Compute the volume-weighted price across all years, per commodity and flow."""
    return (
        trade_df.where(all_not_null("commodity_name", "quantity_tonnes"))
        .groupBy("commodity_name", "trade_flow_label")
        .agg(
            F.sum("quantity_tonnes").alias("total_tonnes"),
            weighted_price().alias("price_usd_per_tonne"),
        )
    )


def estimate_quantiles(mart_df: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of unit price per species group, flow and year."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        _UNIT_PRICE, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        mart_df.where(is_known_flow() & all_not_null("trade_year", "quantity_tonnes"))
        .groupBy("isscaap_group", "trade_flow_code", "trade_year")
        .agg(
            F.count("*").alias("row_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_outliers(
    mart_df: DataFrame, factor: float = OUTLIER_FACTOR, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Find records whose unit price is more than `factor` times above or below the exact commodity-year median."""
    group_keys = ["commodity_fao_code", "trade_year"]
    prices_df = materialize(
        mart_df.where(all_not_null(*group_keys, "quantity_tonnes")).select(
            *TRADE_KEY, _UNIT_PRICE
        )
    )
    price = F.col(_UNIT_PRICE)
    median = F.col("group_median")
    return (
        with_group_median(prices_df, group_keys, _UNIT_PRICE)
        .where(
            (F.col("group_rows") >= min_peers)
            & ~price.between(median / factor, median * factor)
        )
        .select(
            *prices_df.columns,
            median.alias("median_price"),
            F.col("group_rows").alias("peer_count"),
        )
    )


def impute_tonnes_from_last_price(mart_df: DataFrame) -> DataFrame:
    """Return records with a null quantity, with their series' forward-filled price and the tonnes imputed from it."""
    valid_df = materialize(
        mart_df.where(all_not_null(*TRADE_KEY)).select(
            *TRADE_KEY, "value_usd", "quantity_tonnes"
        )
    )
    # Quantity is null for either all rows of a key or none, so a null price identifies a year that needs imputation.
    yearly_prices_df = valid_df.groupBy(TRADE_KEY).agg(weighted_price().alias("price"))
    known_price = F.when(
        all_not_null("price"),
        F.struct(F.col("trade_year").alias("price_year"), "price"),
    )
    last_known_price = F.last(known_price, ignorenulls=True).over(
        yearly_window(*SERIES_KEY)
    )
    forward_filled_df = yearly_prices_df.withColumn("latest", last_known_price).where(
        F.col("price").isNull()
    )
    return join_summary(
        valid_df.where(F.col("quantity_tonnes").isNull()), forward_filled_df, TRADE_KEY
    ).select(
        *TRADE_KEY,
        "value_usd",
        "latest.price_year",
        F.col("latest.price").alias("price_usd_per_tonne"),
        F.try_divide("value_usd", "latest.price").alias("estimated_tonnes"),
    )


def compute_chained_index(trade_df: DataFrame) -> DataFrame:
    """Compute a chained Fisher index of export prices per species group, with base 100 in the group's first year.

    Each link compares only commodities exported in both years, so changes in commodity mix do not affect the index.
    """
    series_window = yearly_window("isscaap_group", "commodity_fao_code")
    lagged_df = aggregate_export_prices(
        trade_df, "isscaap_group", "commodity_fao_code", "trade_year"
    ).withColumns(
        {
            "old_price": previous_year_value("price", series_window),
            "old_tonnes": previous_year_value("tonnes", series_window),
        }
    )
    new_price = F.when(all_not_null("old_price"), F.col("price"))
    laspeyres, paasche = (
        F.try_divide(
            F.sum(new_price * F.col(weight_column)),
            F.sum(F.col("old_price") * F.col(weight_column)),
        )
        for weight_column in ("old_tonnes", "tonnes")
    )
    links_df = lagged_df.groupBy("isscaap_group", "trade_year").agg(
        F.count("old_price").alias("matched_commodities"),
        F.sqrt(laspeyres * paasche).alias("price_link"),
    )
    group_window = yearly_window("isscaap_group")
    return links_df.withColumn(
        "price_index",
        100 * F.product(F.coalesce("price_link", F.lit(1.0))).over(group_window),
    )
