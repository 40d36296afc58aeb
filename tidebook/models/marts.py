"""The three marts: one wide table of all trade records, and its exporter and world price aggregates.

Join keys are not unique in any input. Fan-out from duplicate keys is intentional: the marts show what was reported,
and the quality reports measure the resulting inflation. No join has a broadcast hint. The commodity lookup grows
with the data, so Spark broadcasts a lookup only while it is small and otherwise shuffles and splits skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook import schema
from tidebook.functions.columns import (
    decade,
    flow_label,
    is_export,
    all_not_null,
    sum_where,
    weighted_price,
)
from tidebook.models import staging
from tidebook.operators.combine import stack
from tidebook.operators.skew import skew_left_join
from tidebook.operators.yearly import SHARE, SHARE_ROWS, plan_partitions
from tidebook.sources.raw import RawTables

PRICE_TRENDS_KEY = ["trade_year", "commodity_name", "isscaap_group", "trade_flow_label"]

# Each model's USD value column and tonnage column.
VALUE_COLUMNS = {
    "stg_trade_value": "value_usd",
    "mart_trade_combined": "value_usd",
    "mart_top_exporters": "total_export_value_usd",
    "mart_price_trends": "global_total_value_usd",
}
TONNES_COLUMNS = {
    "stg_trade_quantity": "quantity_tonnes",
    "mart_trade_combined": "quantity_tonnes",
    "mart_top_exporters": "total_export_tonnes",
    "mart_price_trends": "global_total_tonnes",
}


def select_country_names(ref_country: DataFrame) -> DataFrame:
    """Select the country lookup columns, renamed to match the marts."""
    return ref_country.select("un_code", "name_en", "iso3_code").toDF(
        "country_un_code", "country_name", "country_iso3"
    )


def select_commodity_names(ref_commodity: DataFrame) -> DataFrame:
    """Select the commodity lookup columns, renamed to match the marts."""
    lookup_df = ref_commodity.select("fao_code", "commodity_name_en", "isscaap_group")
    return lookup_df.toDF("commodity_fao_code", "commodity_name", "isscaap_group")


def continents(ref_country: DataFrame) -> DataFrame:
    """Return one `continent` per country code, taking the first alphabetically to avoid join fan-out."""
    lookup_df = ref_country.where(all_not_null("continent_group"))
    return lookup_df.groupBy(F.col("un_code").alias("country_un_code")).agg(
        F.min("continent_group").alias("continent")
    )


def with_quantity(values: DataFrame, quantities: DataFrame) -> DataFrame:
    """Left join staged values to all staged quantities with the same trade key and compute the unit price."""
    joined_df = skew_left_join(
        values,
        quantities.select(*schema.TRADE_KEY, "quantity_tonnes"),
        schema.TRADE_KEY,
        merge=True,
    )
    return _with_unit_price(joined_df)


def _with_unit_price(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "unit_price_usd_per_tonne", F.try_divide("value_usd", "quantity_tonnes")
    )


def with_country(df: DataFrame, ref_country: DataFrame) -> DataFrame:
    """Add `country_name` and `country_iso3`, which are null for unmatched codes."""
    return df.join(select_country_names(ref_country), "country_un_code", "left")


def with_commodity(df: DataFrame, ref_commodity: DataFrame) -> DataFrame:
    """Add `commodity_name` and `isscaap_group`, which are null for unmatched codes."""
    return skew_left_join(
        df, select_commodity_names(ref_commodity), ["commodity_fao_code"]
    )


def combine(
    values: DataFrame,
    quantities: DataFrame,
    ref_country: DataFrame,
    ref_commodity: DataFrame,
) -> DataFrame:
    """`mart_trade_combined` from staged figures: each value with its quantity, unit price and names."""
    return _with_flow_label(
        with_commodity(
            with_country(with_quantity(values, quantities), ref_country), ref_commodity
        )
    )


def combine_by_year(
    values: DataFrame,
    quantities: DataFrame,
    ref_country: DataFrame,
    ref_commodity: DataFrame,
    share_rows: int = SHARE_ROWS,
) -> DataFrame:
    """Like `combine`, but partitioned for writing: shuffle the narrow inputs once to avoid shuffling the wide rows."""
    quantities = quantities.select(*schema.TRADE_KEY, "quantity_tonnes")
    plan = plan_partitions(
        stack([values, quantities]), "commodity_fao_code", share_rows
    )
    joined_df = skew_left_join(
        plan.assign(values),
        plan.assign(quantities),
        [*schema.TRADE_KEY, SHARE],
        join=plan.join,
    )
    enriched_df = with_country(
        _with_unit_price(staging.recompute_measures(joined_df)), ref_country
    )
    mart_df = _with_flow_label(
        skew_left_join(
            enriched_df,
            select_commodity_names(ref_commodity),
            [plan.key],
            join=plan.look_up,
        )
    )
    if plan.crowded is None:
        return mart_df
    skewed_df = combine(
        values.where(plan.crowded),
        quantities.where(plan.crowded),
        ref_country,
        ref_commodity,
    )
    return stack([mart_df, skewed_df.hint("rebalance", "trade_year")])


def _with_flow_label(df: DataFrame) -> DataFrame:
    return df.withColumn("trade_flow_label", flow_label()).select(
        schema.TRADE_COMBINED.names
    )


def trade_combined(raw: RawTables) -> DataFrame:
    """`mart_trade_combined` from the raw tables."""
    return combine(
        staging.VALUES.rows(raw.value),
        staging.QUANTITIES.rows(raw.quantity),
        raw.country,
        raw.commodity,
    )


def trade_combined_by_year(raw: RawTables) -> DataFrame:
    """Build `mart_trade_combined` from the raw tables, partitioned for writing."""
    values = staging.VALUES.rows(raw.value)
    quantities = staging.QUANTITIES.rows(raw.quantity)
    return combine_by_year(values, quantities, raw.country, raw.commodity)


def filter_trusted(
    mart_df: DataFrame, flags: Sequence[str] = schema.TRUSTED_FLAGS
) -> DataFrame:
    """Filter the wide mart by `flags` (default: official and estimated) to get `trade` for summaries and reports.

    `row_count` is the number of mart rows each row represents. It is 1 here and can be higher in `totals.trade_totals`.
    """
    return mart_df.where(F.col("data_quality_flag").isin(*flags)).withColumn(
        "row_count", F.lit(1).cast("bigint")
    )


def top_exporters(trade: DataFrame, *within: str) -> DataFrame:
    """`mart_top_exporters`: export value, tonnes and mean unit price per named country, commodity and year."""
    price_sum = F.sum(F.col("unit_price_usd_per_tonne") * F.col("row_count"))
    price_count = sum_where(all_not_null("unit_price_usd_per_tonne"), "row_count")
    return (
        trade.where(is_export() & all_not_null("country_name", "commodity_name"))
        .groupBy(
            "country_name",
            "country_iso3",
            "commodity_name",
            "isscaap_group",
            "trade_year",
            *within
        )
        .agg(
            F.sum("value_usd").alias("total_export_value_usd"),
            F.sum("quantity_tonnes").alias("total_export_tonnes"),
            (price_sum / price_count).alias("avg_unit_price_usd_per_tonne"),
            F.sum("row_count").alias("record_count"),
        )
        .withColumn("decade", decade().cast("double"))
        .select(schema.TOP_EXPORTERS.names)
    )


def price_trends(trade: DataFrame, *within: str) -> DataFrame:
    """Build `mart_price_trends`: the volume-weighted world price per year, named commodity and flow."""
    return (
        trade.where(all_not_null("commodity_name", "quantity_tonnes"))
        .groupBy(*PRICE_TRENDS_KEY, *within)
        .agg(
            weighted_price().alias("global_avg_price_usd_per_tonne"),
            F.sum("value_usd").alias("global_total_value_usd"),
            F.sum("quantity_tonnes").alias("global_total_tonnes"),
            F.count_distinct("country_un_code").alias("reporting_country_count"),
        )
        .drop(*within)
    )


# If the input's partitioning already co-locates each group, pass its partition columns as `within` to avoid a shuffle.
SUMMARIES = {"mart_top_exporters": top_exporters, "mart_price_trends": price_trends}


def summarize_by_year(
    name: str, mart_df: DataFrame, share_rows: int = SHARE_ROWS
) -> DataFrame:
    """Build one of the `SUMMARIES` from the stored wide mart, using one shuffle to group and partition for writing."""
    summary_fn = SUMMARIES[name]
    trade = filter_trusted(mart_df).where(all_not_null("commodity_name"))
    plan = plan_partitions(trade, "commodity_name", share_rows)
    # Ratios compress poorly, so recomputing the unit price is cheaper than shuffling it.
    summary_df = summary_fn(_with_unit_price(plan.deal(plan.assign(trade))), SHARE)
    if plan.crowded is None:
        return summary_df
    return stack(
        [
            summary_df,
            summary_fn(trade.where(plan.crowded)).hint("rebalance", "trade_year"),
        ]
    )
