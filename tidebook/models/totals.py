"""Aggregate the wide mart's trusted rows by trade key, directly from the raw tables.

Most reports only sum dollars and tonnes, so they can avoid computing the full mart when it is not stored. A key
with m values and n quantities fans out to m x n rows, but their sums can be derived from each side's count and sum.
Both sides are grouped in a single shuffle after partial aggregation, so hot keys do not cause skew.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.columns import (
    flow_is,
    flow_label,
    is_trusted,
    name_contains,
    all_not_null,
)
from tidebook.models import marts, staging
from tidebook.operators.combine import stack
from tidebook.operators.skew import is_broadcastable, join_summary
from tidebook.schema import STAGED_VALUE, TRADE_COMBINED, TRADE_KEY
from tidebook.sources.folders import materialize
from tidebook.sources.raw import RawTables

NAME_COLUMNS = ("country_name", "country_iso3", "commodity_name", "isscaap_group")

_KEY_WITHIN_FLOW = ["country_un_code", "commodity_fao_code", "trade_year"]
_ADDITIVE_MEASURES = ("row_count", "value_usd", "quantity_tonnes")
_SIDE_AGGREGATES = (
    "count(value_usd) AS value_rows",
    "sum(value_usd) AS usd",
    "greatest(count(quantity_tonnes), 1) AS matches",
    "sum(quantity_tonnes) AS tonnes",
    "sum(1 / quantity_tonnes) AS per_tonne",
)


def trade_totals(
    raw: RawTables, *name_columns: str, flow: str | None = None
) -> DataFrame:
    """Return the equivalent of `marts.trusted(combined)` aggregated by trade key and the requested `NAME_COLUMNS`.

    Each row represents `row_count` mart rows: `value_usd` and `quantity_tonnes` are their sums, and
    `unit_price_usd_per_tonne` is their mean. If `flow` is set, the result is filtered to that flow and partitioned
    by the remaining key columns, so downstream steps keyed by country, commodity and year need no extra shuffle.
    """
    if unknown_columns := set(name_columns) - set(NAME_COLUMNS):
        raise ValueError(f"The lookups have no {sorted(unknown_columns)}.")
    totals = _matched_totals(raw, flow)
    totals = _join_lookup(totals, marts.select_country_names(raw.country), name_columns)
    totals = _join_lookup(
        totals, marts.select_commodity_names(raw.commodity), name_columns
    )
    return totals.withColumn("trade_flow_label", flow_label())


def prefilter_by_product(raw: RawTables, keyword: str) -> RawTables:
    """Prefilter the raw values and quantities to commodities whose name contains `keyword`.

    The optimizer cannot push a name filter below the step that matches values to quantities, so it is applied here.
    This only pays off without a shuffle; if the codes are too large to broadcast, the tables are returned unfiltered.
    """
    matching_commodities = raw.commodity.where(
        name_contains(keyword, "commodity_name_en")
    )
    codes = matching_commodities.select(F.col("fao_code").alias("commodity_fao_code"))
    if not is_broadcastable(codes):
        codes = materialize(codes.distinct())
        if not is_broadcastable(codes):
            return raw
    value, quantity = (
        df.join(codes, "commodity_fao_code", "left_semi")
        for df in (raw.value, raw.quantity)
    )
    return replace(raw, value=value, quantity=quantity)


def matched_values(raw: RawTables) -> DataFrame:
    """Return one row per staged value, with its quantity join fan-out (`row_count`) and mean tonnes and unit price."""
    quantities = (
        staging.QUANTITIES.rows(raw.quantity)
        .where(all_not_null(*TRADE_KEY))
        .groupBy(TRADE_KEY)
    )
    tonnes = F.col("quantity_tonnes")
    means = quantities.agg(F.count("*"), F.avg(tonnes), F.avg(1 / tonnes))
    means = means.toDF(*TRADE_KEY, "row_count", "quantity_tonnes", "per_tonne")
    matched = join_summary(
        staging.VALUES.rows(raw.value), means, TRADE_KEY, "left"
    ).fillna({"row_count": 1})
    return matched.withColumn(
        "unit_price_usd_per_tonne", F.col("value_usd") * F.col("per_tonne")
    ).drop("per_tonne")


def build_preaggregated_models(raw: RawTables) -> dict[str, DataFrame]:
    """Return `stg_trade_value` and the three marts, keyed by name, from one materialized pass over the raw data.

    The wide mart is pre-aggregated: each row represents `row_count` rows that differ only in their quantity.
    """
    values = materialize(matched_values(raw))
    enriched = _join_lookup(
        values, marts.select_country_names(raw.country), NAME_COLUMNS, ["row_count"]
    )
    enriched = _join_lookup(
        enriched,
        marts.select_commodity_names(raw.commodity),
        NAME_COLUMNS,
        ["row_count"],
    )
    combined = enriched.withColumn("trade_flow_label", flow_label()).select(
        *TRADE_COMBINED.names, "row_count"
    )
    scaled_measures = {
        name: F.col(name) * F.col("row_count")
        for name in ("value_usd", "quantity_tonnes")
    }
    trusted_trade = combined.where(is_trusted()).withColumns(scaled_measures)
    summaries = {
        name: summarize(trusted_trade) for name, summarize in marts.SUMMARIES.items()
    }
    return {
        "stg_trade_value": values.select(STAGED_VALUE.names),
        "mart_trade_combined": combined,
        **summaries,
    }


def _matched_totals(raw: RawTables, flow: str | None) -> DataFrame:
    values = staging.VALUES.rows(raw.value).where(is_trusted())
    quantities = staging.QUANTITIES.rows(raw.quantity).where(all_not_null(*TRADE_KEY))
    facts = stack([values, quantities])
    aggs = [F.expr(expr) for expr in _SIDE_AGGREGATES]
    if flow is None:
        totals = facts.groupBy(TRADE_KEY).agg(*aggs)
    else:
        totals = (
            facts.where(flow_is(flow))
            .groupBy(_KEY_WITHIN_FLOW)
            .agg(F.lit(flow).alias("trade_flow_code"), *aggs)
        )
    return totals.where("value_rows > 0").selectExpr(
        *TRADE_KEY,
        "value_rows * matches AS row_count",
        "usd * matches AS value_usd",
        "tonnes * value_rows AS quantity_tonnes",
        "try_divide(usd * per_tonne, value_rows * matches) AS unit_price_usd_per_tonne",
    )


def _join_lookup(
    totals: DataFrame,
    lookup: DataFrame,
    name_columns: Collection[str],
    measures: Collection[str] = _ADDITIVE_MEASURES,
) -> DataFrame:
    """Left join a lookup on its first column, scaling `measures` by the duplicate count instead of fanning out."""
    join_key = lookup.columns[0]
    lookup_columns = [name for name in lookup.columns if name in name_columns]
    lookup_counts = lookup.groupBy(join_key, *lookup_columns).count()
    if not lookup_columns:
        lookup_counts = lookup_counts.where("count > 1")
    scaled_measures = [f"{name} * coalesce(count, 1) AS {name}" for name in measures]
    other_columns = [name for name in totals.columns if name not in measures]
    return join_summary(totals, lookup_counts, [join_key], "left").selectExpr(
        *other_columns, *lookup_columns, *scaled_measures
    )
