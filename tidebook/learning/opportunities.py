"""Recommend commodities that a country does not export yet, using collaborative filtering.

Country similarity is based on the overlap of exported commodities. A commodity's score for a country is the
similarity-weighted share of all other countries that export it.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.analytics.exports import LINE_KEY
from tidebook.operators.country_matrix import (
    TILE_KEY,
    Tiling,
    aggregate_country_pairs,
    iter_matrix_blocks,
)
from tidebook.operators.ranking import top_n_per_group
from tidebook.sources.folders import materialize

# Cosine similarity is raised to this power so that the nearest peers outweigh many weakly similar ones.
_SIMILARITY_EXPONENT = 4
_SCORE_DECIMALS = 9
_CANDIDATE_SCHEMA = "country_un_code string, commodity_fao_code string, score double, exporter_count bigint"


def recommend(
    export_lines: DataFrame, count: int, tiling: Tiling | None = None
) -> DataFrame:
    """Return the top `count` new commodities per country, with `score` (0 to 1), `exporter_count` and `place`.

    `export_lines` holds the exported (country, commodity) pairs. Every commodity is scored for every country, but
    the full score matrix is never shuffled: each task scores one tile of commodities and countries and emits only
    its local top candidates, from which the global top `count` are selected.
    """

    def score_tile(cells_pdf: pd.DataFrame, peers_pdf: pd.DataFrame) -> pd.DataFrame:
        if cells_pdf.empty or peers_pdf.empty:
            return pd.DataFrame()
        target_idx, target_countries = pd.factorize(peers_pdf["country"])
        countries = pd.Index(
            sorted(
                {
                    *cells_pdf["country_un_code"].unique(),
                    *peers_pdf["peer"].unique(),
                    *target_countries,
                }
            )
        )
        weights = np.zeros((len(countries), len(target_countries)))
        weights[countries.get_indexer(peers_pdf["peer"]), target_idx] = peers_pdf[
            "weight"
        ]

        results = []
        for commodities, (exported,) in iter_matrix_blocks(
            cells_pdf, countries, ["sold"]
        ):
            scores = np.where(
                exported[:, countries.get_indexer(target_countries)],
                0,
                exported @ weights,
            ).round(_SCORE_DECIMALS)
            top_indices = np.argsort(-scores, axis=0, kind="stable")[:count]
            rank, country_idx = np.nonzero(
                np.take_along_axis(scores, top_indices, axis=0)
            )
            commodity_idx = top_indices[rank, country_idx]
            candidates = {
                "country_un_code": target_countries[country_idx],
                "commodity_fao_code": commodities[commodity_idx],
                "score": scores[commodity_idx, country_idx],
                "exporter_count": np.count_nonzero(exported, axis=1)[commodity_idx],
            }
            results.append(pd.DataFrame(candidates))
        return pd.concat(results)

    cells = materialize(export_lines.select(LINE_KEY).distinct()).withColumns(
        {"sold": F.lit(1.0), "period": F.lit(0)}
    )
    tiling = tiling or Tiling.fitting(cells, "period")
    peers = tiling.by_country(_compute_peer_weights(cells, tiling), "country").groupBy(
        TILE_KEY
    )
    candidates = (
        tiling.by_commodity(cells)
        .groupBy(TILE_KEY)
        .cogroup(peers)
        .applyInPandas(score_tile, _CANDIDATE_SCHEMA)
    )
    return top_n_per_group(
        candidates, ["country_un_code"], [F.desc("score"), "commodity_fao_code"], count
    )


def _compute_peer_weights(cells: DataFrame, tiling: Tiling) -> DataFrame:
    """Return a `weight` for each `country` and `peer` that share a commodity. Weights sum to 1 per country."""
    norms = materialize(
        cells.groupBy("country_un_code").agg(F.sqrt(F.count("*")).alias("length"))
    )
    normalized = cells.join(norms, "country_un_code").withColumn(
        "unit", 1 / F.col("length")
    )
    cosines = aggregate_country_pairs(
        normalized,
        "period",
        ["unit"],
        lambda band, x: [x[:, band].T @ x],
        ["cosine"],
        tiling,
    )
    similarity = F.pow("cosine", _SIMILARITY_EXPONENT)
    weight = similarity / F.sum(similarity).over(Window.partitionBy("country_a"))
    peer_pairs = cosines.where(F.col("country_a") != F.col("country_b"))
    return peer_pairs.select("country_a", "country_b", weight).toDF(
        "country", "peer", "weight"
    )
