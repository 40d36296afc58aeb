"""Trade structure analyses: comparative advantage, export similarity, complexity and commodity families."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.analytics.exports import LINE_KEY, aggregate_export_values
from tidebook.functions.columns import decade, all_not_null
from tidebook.operators.components import connected_components
from tidebook.operators.country_matrix import Tiling, aggregate_country_pairs
from tidebook.operators.skew import join_summary
from tidebook.sources.folders import materialize

# Mathematically equal shares may differ by this much due to floating-point rounding in their sums.
_SHARE_TOLERANCE = 1e-12
_ITERATIONS_PER_CHECKPOINT = 5


def compute_comparative_advantage(trade_df: DataFrame) -> DataFrame:
    """Compute Balassa's revealed comparative advantage per country, commodity and year.

    This is the commodity's share of the country's exports divided by its share of world exports.
    """
    usd = F.col("export_value_usd")
    exports_df = aggregate_export_values(trade_df, "trade_year", *LINE_KEY)
    totals_df = exports_df.groupBy("trade_year", "country_un_code").agg(
        F.sum(usd).alias("country_usd")
    )
    totals_df = totals_df.withColumn(
        "world_usd", F.sum("country_usd").over(Window.partitionBy("trade_year"))
    )
    commodity_usd = F.sum(usd).over(
        Window.partitionBy("commodity_fao_code", "trade_year")
    )
    country_share = usd / F.col("country_usd")
    world_share = F.col("commodity_usd") / F.col("world_usd")
    enriched_df = exports_df.withColumn("commodity_usd", commodity_usd)
    return join_summary(
        enriched_df, totals_df, ["trade_year", "country_un_code"]
    ).select(
        *exports_df.columns,
        country_share.alias("country_share"),
        world_share.alias("world_share"),
        F.try_divide(country_share, world_share).alias("advantage"),
    )


def compute_export_similarity(
    trade_df: DataFrame, tiling: Tiling | None = None
) -> DataFrame:
    """Compute the Finger-Kreinin similarity index per decade for each pair of exporters with a commodity in common."""

    def compute_overlap(
        band_indices: np.ndarray, shares: np.ndarray
    ) -> list[np.ndarray]:
        shared_counts, overlap = np.zeros((2, len(band_indices), shares.shape[1]))
        for row, country in enumerate(band_indices):
            exported_shares = shares[shares[:, country] > 0]
            later_cols = slice(country + 1, None)
            shared_counts[row, later_cols] = np.count_nonzero(
                exported_shares[:, later_cols], axis=0
            )
            overlap[row, later_cols] = np.minimum(
                exported_shares[:, later_cols], exported_shares[:, [country]]
            ).sum(axis=0)
        return [shared_counts, overlap]

    exports_df = materialize(
        aggregate_export_values(
            trade_df.withColumn("decade", decade()), "decade", *LINE_KEY
        )
    )
    exporter_keys = ["decade", "country_un_code"]
    usd = F.col("export_value_usd")
    totals_df = materialize(
        exports_df.groupBy(exporter_keys).agg(F.sum(usd).alias("country_usd"))
    )
    shares_df = exports_df.join(totals_df, exporter_keys).withColumn(
        "share", usd / F.col("country_usd")
    )
    tiling = tiling or Tiling.fitting(exports_df, "decade")
    pairs_df = aggregate_country_pairs(
        shares_df,
        "decade",
        ["share"],
        compute_overlap,
        ["shared_commodities", "overlap"],
        tiling,
    )
    return pairs_df.withColumns(
        {
            "shared_commodities": F.col("shared_commodities").cast("bigint"),
            "overlap": F.least("overlap", F.lit(1.0)),
        }
    )


def compute_complexity(trade_df: DataFrame, year: int, iterations: int) -> DataFrame:
    """Apply Hidalgo and Hausmann's method of reflections to the bipartite country-commodity specialisation graph.

    Each node's score starts as its degree, and each iteration replaces it with the mean score of its neighbours.
    """
    node_keys = ["node_kind", "code"]
    advantage_df = compute_comparative_advantage(
        trade_df.where(F.col("trade_year") == year)
    )
    advantage_df = advantage_df.where(F.col("advantage") >= 1 - _SHARE_TOLERANCE)
    country = (F.lit("country"), "country_un_code")
    commodity = (F.lit("commodity"), "commodity_fao_code")
    bidirectional_edges = F.stack(
        F.lit(2), *country, *commodity, *commodity, *country
    ).alias(*node_keys, "partner_kind", "partner")
    edges_df = materialize(advantage_df.select(bidirectional_edges))

    degree = F.count("*").alias("link_count")
    scores_df = edges_df.groupBy(node_keys).agg(
        degree, F.count("*").cast("double").alias("score")
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df)
        messages_df = (
            join_summary(edges_df, scores_df, node_keys)
            .select("partner_kind", "partner", "score")
            .toDF(*node_keys, "score")
        )
        scores_df = messages_df.groupBy(node_keys).agg(
            degree, F.avg("score").alias("score")
        )
    return scores_df


def find_commodity_families(commodities_df: DataFrame) -> DataFrame:
    """Group commodity codes into connected components, linked transitively by shared or reassigned names.

    Names are trimmed and compared case-insensitively. Each code is linked only to the minimum code for each of its
    names, so the edge count grows linearly with the number of codes sharing a name.
    """
    normalised_name = F.lower(F.trim("commodity_name_en")).alias("name")
    codes_df = materialize(
        commodities_df.where(all_not_null("fao_code"))
        .select("fao_code", normalised_name)
        .distinct()
    )
    named_df = codes_df.where(F.col("name") != "")
    min_codes_df = named_df.groupBy("name").agg(F.min("fao_code").alias("first_code"))
    roots_df = connected_components(
        join_summary(named_df, min_codes_df, ["name"]).select("fao_code", "first_code")
    )

    sizes_df = roots_df.groupBy(F.col("root").alias("family_code")).agg(
        (F.count("*") + 1).alias("family_size")
    )
    members_df = (
        codes_df.select("fao_code")
        .distinct()
        .join(roots_df.withColumnRenamed("node", "fao_code"), "fao_code", "left")
    )
    members_df = members_df.withColumn("family_code", F.coalesce("root", "fao_code"))
    families_df = join_summary(members_df, sizes_df, ["family_code"], "left").fillna(
        {"family_size": 1}
    )
    return families_df.select("fao_code", "family_code", "family_size")
