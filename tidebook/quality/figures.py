"""Quality reports on staged trade data: duplicate keys, unmatched records, unknown codes, gaps and diffs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.columns import (
    copies,
    is_export,
    is_trusted,
    zero_if_null,
    all_not_null,
    sum_where,
    yearly_window,
)
from tidebook.operators.combine import stack
from tidebook.schema import (
    ESTIMATED,
    EXPORT,
    FLOW_LABELS,
    OFFICIAL,
    SERIES_KEY,
    TRADE_KEY,
)


def _aggregate_sides_per_key(
    values_df: DataFrame, quantities_df: DataFrame
) -> DataFrame:
    """Count and sum values and quantities for each trade key with no nulls, using a union instead of a join."""
    return (
        stack(
            [
                values_df.select(*TRADE_KEY, "value_usd"),
                quantities_df.select(*TRADE_KEY, "quantity_tonnes"),
            ]
        )
        .where(all_not_null(*TRADE_KEY))
        .groupBy(TRADE_KEY)
        .agg(
            F.count("value_usd").alias("value_rows"),
            F.count("quantity_tonnes").alias("quantity_rows"),
            zero_if_null(F.sum("value_usd")).alias("value_usd"),
            zero_if_null(F.sum("quantity_tonnes")).alias("quantity_tonnes"),
        )
    )


def find_duplicate_keys(values_df: DataFrame, quantities_df: DataFrame) -> DataFrame:
    """Return keys duplicated in either input, with the joined row count and the extra USD caused by join fan-out."""
    fanout = F.greatest("quantity_rows", F.lit(1))
    return (
        _aggregate_sides_per_key(values_df, quantities_df)
        .where(F.greatest("value_rows", "quantity_rows") > 1)
        .select(
            *TRADE_KEY,
            "value_rows",
            "quantity_rows",
            (F.col("value_rows") * fanout).alias("joined_rows"),
            "value_usd",
            (F.col("value_usd") * (fanout - 1)).alias("extra_value_usd"),
        )
    )


def coverage(values_df: DataFrame, quantities_df: DataFrame) -> DataFrame:
    """Count keys with a value, a quantity or both per reporter and year, and sum the unmatched USD and tonnes."""
    is_value_only = F.col("quantity_rows") == 0
    is_quantity_only = F.col("value_rows") == 0
    return (
        _aggregate_sides_per_key(values_df, quantities_df)
        .groupBy("country_un_code", "trade_year")
        .agg(
            F.count_if(~is_value_only & ~is_quantity_only).alias("both_keys"),
            F.count_if(is_value_only).alias("value_only_keys"),
            F.count_if(is_quantity_only).alias("quantity_only_keys"),
            zero_if_null(sum_where(is_value_only)).alias("unpriced_value_usd"),
            zero_if_null(sum_where(is_quantity_only, "quantity_tonnes")).alias(
                "lost_tonnes"
            ),
        )
    )


def find_lookup_issues(
    values_df: DataFrame, country_df: DataFrame, commodity_df: DataFrame
) -> DataFrame:
    """Return referenced codes that are missing, duplicated or unnamed in their lookup, with affected rows and USD."""
    join_keys = ["lookup_name", "code"]
    used_codes_df = (
        values_df.withColumnsRenamed(
            {"country_un_code": "country", "commodity_fao_code": "commodity"}
        )
        .unpivot("value_usd", ["country", "commodity"], *join_keys)
        .groupBy(join_keys)
        .agg(F.count("*").alias("fact_rows"), F.sum("value_usd").alias("value_usd"))
    )
    lookups = [
        country_df.select(F.lit("country"), "un_code", "name_en").toDF(
            *join_keys, "name"
        ),
        commodity_df.select(F.lit("commodity"), "fao_code", "commodity_name_en").toDF(
            *join_keys, "name"
        ),
    ]
    counts_df = (
        stack(lookups)
        .groupBy(join_keys)
        .agg(F.count("*").alias("lookup_rows"), F.count("name").alias("names"))
    )
    issue_type = (
        F.when(F.col("lookup_rows") == 0, "missing")
        .when(F.col("lookup_rows") > 1, "repeated")
        .when(F.col("names") == 0, "unnamed")
    )
    return (
        used_codes_df.join(counts_df, join_keys, "left")
        .fillna({"lookup_rows": 0})
        .select(
            *join_keys,
            issue_type.alias("problem"),
            "lookup_rows",
            "fact_rows",
            "value_usd",
        )
        .where(all_not_null("problem"))
    )


def compute_flag_distribution(values_df: DataFrame) -> DataFrame:
    """Count official, estimated and other rows per reporter and year, with the USD share of the latter two."""
    flag = F.col("data_quality_flag")
    is_estimated = flag == ESTIMATED
    is_other = ~is_trusted()
    return values_df.groupBy("country_un_code", "trade_year").agg(
        F.count_if(flag == OFFICIAL).alias("official_rows"),
        F.count_if(is_estimated).alias("estimated_rows"),
        F.count_if(is_other).alias("other_rows"),
        F.sum("value_usd").alias("total_value_usd"),
        zero_if_null(sum_where(is_estimated) / F.sum("value_usd")).alias(
            "estimated_share"
        ),
        zero_if_null(sum_where(is_other) / F.sum("value_usd")).alias("other_share"),
    )


def find_year_gaps(values_df: DataFrame) -> DataFrame:
    """Return each range of missing years between two reported years of a series."""
    years_df = values_df.where(all_not_null(*TRADE_KEY)).select(TRADE_KEY).distinct()
    gap_start = F.lag("trade_year").over(yearly_window(*SERIES_KEY)) + 1
    return (
        years_df.withColumn("gap_start", gap_start)
        .where(F.col("gap_start") < F.col("trade_year"))
        .select(
            *SERIES_KEY,
            "gap_start",
            (F.col("trade_year") - 1).alias("gap_end"),
            F.try_subtract("trade_year", "gap_start").alias("missing_years"),
        )
    )


def diff_staged_values(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the trade keys whose flags, amounts or row counts differ between two versions of the staged values."""
    union_df = stack(
        [
            old_df.withColumnRenamed("value_usd", "old_usd"),
            new_df.withColumnRenamed("value_usd", "new_usd"),
        ]
    )
    per_record_df = union_df.groupBy(
        *TRADE_KEY, "data_quality_flag", "value_usd_thousands"
    ).agg(
        F.count("old_usd").alias("old_rows"),
        F.count("new_usd").alias("new_rows"),
        F.sum("old_usd").alias("old_value_usd"),
        F.sum("new_usd").alias("new_value_usd"),
    )
    metric_cols = ["old_rows", "new_rows", "old_value_usd", "new_value_usd"]
    per_key_df = per_record_df.groupBy(TRADE_KEY).agg(
        F.bool_or(F.col("old_rows") != F.col("new_rows")).alias("differs"),
        *[F.sum(name).alias(name) for name in metric_cols],
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return per_key_df.where("differs").select(
        *TRADE_KEY, change_type.alias("difference"), *metric_cols
    )


def reconcile_exports(
    values_df: DataFrame, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile yearly export USD across staging and the three marts to show the effect of duplicates and filters."""
    usd = F.col("value_usd")
    combined_df = marts["mart_trade_combined"].where(is_export())
    combined_df = combined_df.withColumn("value_usd", usd * copies(combined_df))
    priced_df = marts["mart_price_trends"].where(
        F.col("trade_flow_label") == FLOW_LABELS[EXPORT]
    )
    layers_df = stack(
        [
            values_df.where(is_export()).select("trade_year", usd.alias("staged_usd")),
            combined_df.select(
                "trade_year",
                usd.alias("combined_usd"),
                F.when(is_trusted(), usd).alias("trusted_usd"),
            ),
            marts["mart_top_exporters"].select(
                "trade_year", F.col("total_export_value_usd").alias("exporters_usd")
            ),
            priced_df.select(
                "trade_year", F.col("global_total_value_usd").alias("priced_usd")
            ),
        ]
    )
    amount_cols = layers_df.drop("trade_year").columns
    totals_df = layers_df.groupBy("trade_year").agg(
        *[F.sum(name).alias(name) for name in amount_cols]
    )
    return totals_df.where(all_not_null("staged_usd")).fillna(0.0, amount_cols)
