"""Pre-aggregated and sampled tables that serve dashboards without scanning the wide mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.columns import decade, is_known_flow, all_not_null
from tidebook.models.marts import continents
from tidebook.operators.combine import stack
from tidebook.operators.sampling import stratified_sample
from tidebook.operators.skew import join_summary
from tidebook.schema import TRADE_KEY
from tidebook.sources.folders import materialize

# 2**14 buckets: an HLL sketch takes at most 16 kB and has a standard error of 0.8 percent.
SKETCH_BITS = 14

_CUBE_DIMENSIONS = {
    "by_continent": "continent",
    "by_group": "isscaap_group",
    "by_year": "trade_year",
}
_CUBE_TOTALS = {"value_usd": "total_value_usd", "quantity_tonnes": "total_tonnes"}


def cube(trade: DataFrame, ref_country: DataFrame) -> DataFrame:
    """Build a cube of totals per flow over continent, species group and year. `by_*` flags mark grouped dimensions.

    A single pass pre-aggregates the input into two much smaller grouping sets: sums at the finest grain, and bitmaps
    of the years each commodity was traded (one long per 64-year bucket). Only these rows are expanded for the cube.
    """
    enriched_df = join_summary(
        trade.where(is_known_flow()),
        continents(ref_country),
        ["country_un_code"],
        "left",
    )
    year_bit = F.expr("shiftleft(1L, int(coalesce(trade_year & 63, 0)))")
    encoded_df = enriched_df.withColumns(
        {"span": F.shiftright("trade_year", 6), "years": year_bit}
    )
    keys = ["trade_flow_code", "continent", "isscaap_group"]
    bitmap_keys = ["commodity_fao_code", "span"]
    sums = [F.sum(name).alias(name) for name in _CUBE_TOTALS]
    grouped = encoded_df.groupingSets(
        [[*keys, "trade_year"], [*keys, *bitmap_keys]],
        *keys,
        "trade_year",
        *bitmap_keys
    )
    year_bitmap = F.bit_or("years").alias("years")
    preaggregated_df = materialize(
        grouped.agg(
            (F.grouping("trade_year") == 0).alias("is_cell"), *sums, year_bitmap
        )
    )

    totals_df = _aggregate_grouping_sets(
        preaggregated_df.where("is_cell"), list(_CUBE_DIMENSIONS), [], *sums
    )
    bitmaps_df = _aggregate_grouping_sets(
        preaggregated_df.where(all_not_null("commodity_fao_code")),
        ["by_continent", "by_group"],
        bitmap_keys,
        year_bitmap,
    )
    return (
        stack(
            [
                totals_df,
                _commodity_counts(bitmaps_df, [*keys, "by_continent", "by_group"]),
            ]
        )
        .groupBy("trade_flow_code", *_CUBE_DIMENSIONS, *_CUBE_DIMENSIONS.values())
        .agg(*sums, F.coalesce(F.sum("count"), F.lit(0)).alias("commodity_count"))
        .withColumnsRenamed(_CUBE_TOTALS)
    )


def _aggregate_grouping_sets(
    df: DataFrame, flags: list[str], extra_keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by flow, `extra_keys` and every subset of the dimensions selected by `flags`."""
    grouping_sets = [["trade_flow_code", *extra_keys]]
    for flag in flags:
        grouping_sets += [[*keys, _CUBE_DIMENSIONS[flag]] for keys in grouping_sets]
    flag_columns = [
        (F.grouping(_CUBE_DIMENSIONS[flag]) == 0).alias(flag) for flag in flags
    ]
    return df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        *flag_columns, *aggregates
    )


def _commodity_counts(bitmaps_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the exact distinct commodity `count` for each group, per year and overall.

    Expects one row per combination of `keys`, commodity and 64-year bucket (`span`).
    """
    bits_df = bitmaps_df.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(63)))
    ).where("bit_get(years, bit) = 1")
    yearly_df = bits_df.groupBy(
        *keys, (F.shiftleft("span", 6) + F.col("bit")).alias("trade_year")
    ).count()
    overall_df = bitmaps_df.groupBy(keys).agg(
        F.count_distinct("commodity_fao_code").alias("count")
    )
    return stack(
        [
            yearly_df.withColumn("by_year", F.lit(True)),
            overall_df.withColumn("by_year", F.lit(False)),
        ]
    )


def decade_totals(trade: DataFrame) -> DataFrame:
    """Sum global value (USD), quantity (tonnes) and mart row counts per flow and decade."""
    per_decade = trade.where(is_known_flow()).groupBy(
        "trade_flow_label", decade().alias("decade")
    )
    return per_decade.agg(
        F.sum("value_usd").alias("total_value_usd"),
        F.sum("quantity_tonnes").alias("total_tonnes"),
        F.sum("row_count").alias("row_count"),
    )


def breadth_summaries(trade: DataFrame) -> DataFrame:
    """Return row counts and mergeable HLL sketches of commodities and country-commodity pairs per flow and year."""
    return (
        trade.where(is_known_flow() & all_not_null(*TRADE_KEY))
        .groupBy("trade_flow_code", "trade_year")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("commodity_fao_code"), SKETCH_BITS).alias(
                "commodities"
            ),
            F.hll_sketch_agg(
                F.xxhash64("country_un_code", "commodity_fao_code"), SKETCH_BITS
            ).alias("lines"),
        )
    )


def _cardinality_aggregates() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("commodities")).alias("commodity_count"),
        F.hll_sketch_estimate(F.hll_union_agg("lines")).alias("line_count"),
    ]


def estimate_cardinality_by_span(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct commodities and country-commodity pairs for each flow.

    Estimates are returned per year, per decade and overall.
    """
    starts = {"year": F.col("trade_year"), "decade": decade(), "all": F.lit(None)}
    spans = [
        F.struct(F.lit(grain).alias("span_kind"), start.alias("span_start"))
        for grain, start in starts.items()
    ]
    exploded_df = summaries.select("*", F.inline(F.array(spans)))
    return exploded_df.groupBy("trade_flow_code", "span_kind", "span_start").agg(
        *_cardinality_aggregates()
    )


def estimate_cardinality_between(
    summaries: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate distinct commodities and country-commodity pairs per flow over an inclusive year range."""
    in_range_df = summaries.where(F.col("trade_year").between(first_year, last_year))
    return in_range_df.groupBy("trade_flow_code").agg(*_cardinality_aggregates())


def preview_sample(mart_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a weighted, stratified sample of the wide mart with `size` rows per flow and year."""
    measures_df = mart_df.select(*TRADE_KEY, "value_usd", "quantity_tonnes")
    return stratified_sample(measures_df, ["trade_flow_code", "trade_year"], size, seed)
