"""Cluster the countries' yearly export profiles into segments of similar exporters, with k-means.

Profiles are sparse vectors: `places` holds the species group indices and `shares` holds the values.
Only the centroids, with one mean per segment and group, are dense.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidebook.analytics.exports import aggregate_export_values
from tidebook.operators.ordering import with_running_totals
from tidebook.session import create_report_df, run_concurrently
from tidebook.sources.folders import materialize

_PROFILE_KEY = ["country_un_code", "trade_year"]
_MEMBER_SCHEMA = "country_un_code string, trade_year bigint, export_value_usd double, segment int, distance double"
_MEAN_SCHEMA = "segment int, isscaap_group string, share double"
_NUM_STARTS = 4
_MAX_ITERATIONS = 200
# Round shares to this many decimals so that profiles differing only by floating-point error compare equal.
_SHARE_DECIMALS = 12

Centroids = Sequence[Sequence[float]]


@dataclass(frozen=True)
class Segmentation:
    """Profiles with their `segment` and `distance` to its centroid, and the centroids as a `share` per group."""

    members: DataFrame
    means: DataFrame


def segment(trade: DataFrame, count: int, seed: int) -> Segmentation:
    """Cluster country-years into `count` segments by each species group's share of export value.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is kept.
    """
    spark = trade.sparkSession
    group_exports = materialize(
        aggregate_export_values(trade, *_PROFILE_KEY, "isscaap_group")
    )
    if group_exports.isEmpty():
        return Segmentation(
            create_report_df(spark, [], _MEMBER_SCHEMA),
            create_report_df(spark, [], _MEAN_SCHEMA),
        )
    indexed = with_running_totals(
        group_exports.select("isscaap_group").distinct(),
        ["isscaap_group"],
        {"groups": F.lit(1)},
    )
    groups = materialize(
        indexed.select(
            "isscaap_group", F.col("groups_before").cast("int").alias("place")
        )
    )

    profiles = materialize(_build_profiles(group_exports.join(groups, "isscaap_group")))
    centroids = _reseed_empty_clusters(
        profiles, _fit_best_centroids(profiles, groups.count(), count, seed), count
    )
    assignments = _assign_segments(profiles, centroids)
    means = _compute_centroids(assignments, len(centroids), len(centroids[0]))
    distance = F.sqrt(
        _squared_distance(_centroids_literal(means)[F.col("segment")])
    ).alias("distance")
    segment_shares = F.transform(
        _centroids_literal(means), lambda mean: mean["shares"][F.col("place")]
    )
    shares = groups.select(
        "isscaap_group", F.posexplode(segment_shares).alias("segment", "share")
    )
    return Segmentation(
        assignments.select(*_PROFILE_KEY, "export_value_usd", "segment", distance),
        shares.select("segment", "isscaap_group", "share"),
    )


def _build_profiles(group_exports: DataFrame) -> DataFrame:
    """Return each profile's total export value, sorted group indices (`places`) and corresponding `shares`."""
    profiles = group_exports.groupBy(_PROFILE_KEY).agg(
        F.sort_array(
            F.collect_list(F.struct("place", F.col("export_value_usd").alias("usd")))
        ).alias("cells"),
        F.sum("export_value_usd").alias("export_value_usd"),
    )
    shares = F.transform(
        "cells.usd",
        lambda usd: F.round(usd / F.col("export_value_usd"), _SHARE_DECIMALS),
    )
    return profiles.withColumns(
        {"places": F.col("cells.place"), "shares": shares}
    ).drop("cells")


def _fit_best_centroids(
    profiles: DataFrame, num_groups: int, count: int, seed: int
) -> Centroids:
    # Spark has no built-in function to construct a sparse vector, so parse one from JSON.
    sparse = F.expr(
        f"named_struct('type', 0, 'size', {num_groups}, 'indices', places, 'values', shares) AS features"
    )
    parsed = F.from_json(
        F.to_json(F.struct(sparse)), StructType().add("features", VectorUDT())
    )
    vectors = profiles.select(parsed["features"].alias("features"))
    models = run_concurrently(
        profiles.sparkSession,
        lambda run: KMeans(k=count, maxIter=_MAX_ITERATIONS, seed=seed + run).fit(
            vectors
        ),
        range(_NUM_STARTS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: Centroids, count: int
) -> Centroids:
    """Drop empty clusters and reseed from the farthest profile until there are `count` or all profiles fit exactly."""
    while True:
        by_segment = _assign_segments(profiles, centroids).groupBy("segment")
        non_empty = sorted(
            by_segment.agg(
                F.max(F.struct("misfit", "places", "shares")).alias("worst")
            ).collect()
        )
        centroids, farthest = [centroids[row.segment] for row in non_empty], max(
            row.worst for row in non_empty
        )
        if len(non_empty) == count or farthest.misfit == 0:
            return centroids
        shares = dict(zip(farthest.places, farthest.shares, strict=True))
        centroids.append(
            [shares.get(group_idx, 0.0) for group_idx in range(len(centroids[0]))]
        )


def _compute_centroids(
    assignments: DataFrame, num_segments: int, num_groups: int
) -> Centroids:
    segment_sizes = dict(assignments.groupBy("segment").count().collect())
    exploded = assignments.select("segment", F.inline(F.arrays_zip("places", "shares")))
    means = [[0.0] * num_groups for _ in range(num_segments)]
    for segment_id, group_idx, total in (
        exploded.groupBy("segment", "places").sum("shares").collect()
    ):
        means[segment_id][group_idx] = total / segment_sizes[segment_id]
    return means


def _assign_segments(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's index as `segment`, and the squared distance to it as `misfit`."""
    distances = F.transform(
        _centroids_literal(centroids),
        lambda centroid, i: F.struct(
            _squared_distance(centroid).alias("misfit"), i.alias("segment")
        ),
    )
    return profiles.withColumn("nearest", F.array_min(distances)).select(
        *profiles.columns, "nearest.*"
    )


def _centroids_literal(centroids: Centroids) -> Column:
    """Build an array literal of the centroids and their squared norms.

    Squares are summed in the same order as in Spark, so a profile equal to a centroid has a distance of exactly 0.
    """
    records = [
        {"shares": c, "squares": reduce(lambda acc, x: acc + x * x, c, 0.0)}
        for c in centroids
    ]
    return F.from_json(
        F.lit(json.dumps(records)),
        "array<struct<shares: array<double>, squares: double>>",
    )


def _squared_distance(centroid: Column) -> Column:
    """Return the squared Euclidean distance from a sparse profile to `centroid`, treating absent groups as 0."""

    def sum_squares(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)

    centroid_shares = F.transform(
        "places", lambda group_idx: centroid["shares"][group_idx]
    )
    absent_squares = F.greatest(
        centroid["squares"] - sum_squares(centroid_shares), F.lit(0.0)
    )
    return (
        sum_squares(F.zip_with("shares", centroid_shares, lambda x, y: x - y))
        + absent_squares
    )
