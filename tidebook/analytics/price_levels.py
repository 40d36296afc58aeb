"""Export price levels per country and year, adjusted for commodity mix (the Geary-Khamis method).

Every price level is initialised to 1. Each iteration computes world prices from export values deflated by the
current levels, then updates each level to the country's export value divided by its volume valued at world prices.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.analytics.exports import LINE_KEY, aggregate_export_prices
from tidebook.operators.country_matrix import Tiling, aggregate_country_pairs
from tidebook.sources.folders import IterativeMaterializer, materialize

ITERATIONS = 20

_EXPORTER_KEY = ["trade_year", "country_un_code"]
_PRICE_LEVEL_SCHEMA = "trade_year bigint, country_un_code string, export_value_usd double, price_level double"


def compute_price_levels(
    trade_df: DataFrame, iterations: int = ITERATIONS, tiling: Tiling | None = None
) -> DataFrame:
    """Compute `export_value_usd` and `price_level` per country and year."""
    exports_df = materialize(
        aggregate_export_prices(trade_df, "trade_year", *LINE_KEY).drop("price")
    )
    tiling = tiling or Tiling.fitting(exports_df, "trade_year")
    return (
        _solve_with_matrix(exports_df, iterations, tiling)
        if tiling.bands == 1
        else _solve_with_joins(exports_df, iterations)
    )


def _solve_with_matrix(
    exports_df: DataFrame, iterations: int, tiling: Tiling
) -> DataFrame:
    """Solve for price levels by iterating on an in-memory coefficient matrix.

    The update is linear in the inverse levels, so its coefficients can be aggregated in one pass over the data. The
    iterations then need only each year's country-by-country matrix, which is known to fit in a single task.
    """

    def compute_coefficients(
        band_indices: np.ndarray, usd: np.ndarray, tonnes: np.ndarray
    ) -> list[np.ndarray]:
        return [(tonnes[:, band_indices] / tonnes.sum(axis=1, keepdims=True)).T @ usd]

    def solve_year(pairs_pdf: pd.DataFrame) -> pd.DataFrame:
        exporter_indices, countries = pd.factorize(pairs_pdf["country_b"])
        matrix = np.zeros((len(countries), len(countries)))
        matrix[countries.get_indexer(pairs_pdf["country_a"]), exporter_indices] = (
            pairs_pdf["coefficient"]
        )
        usd = matrix.sum(axis=0)
        levels = np.ones(len(countries))
        for _ in range(iterations):
            levels = usd / (matrix @ (1 / levels))
        year = pairs_pdf["trade_year"].iloc[0]
        return pd.DataFrame(
            {
                "trade_year": year,
                "country_un_code": countries,
                "export_value_usd": usd,
                "price_level": levels,
            }
        )

    pairs_df = aggregate_country_pairs(
        exports_df,
        "trade_year",
        ["usd", "tonnes"],
        compute_coefficients,
        ["coefficient"],
        tiling,
    )
    return pairs_df.groupBy("trade_year").applyInPandas(solve_year, _PRICE_LEVEL_SCHEMA)


def _solve_with_joins(exports_df: DataFrame, iterations: int) -> DataFrame:
    """Solve for price levels with one pass over the data per iteration. Scales to any number of countries."""
    market_window = Window.partitionBy("commodity_fao_code", "trade_year")
    world_price = F.sum(F.col("usd") / F.col("price_level")).over(
        market_window
    ) / F.sum("tonnes").over(market_window)
    usd = F.sum("usd").alias("export_value_usd")
    level = F.sum("usd") / F.sum(F.col("tonnes") * F.col("world_price"))
    levels_df = exports_df.groupBy(_EXPORTER_KEY).agg(
        usd, F.lit(1.0).alias("price_level")
    )
    materializer = IterativeMaterializer()
    for _ in range(iterations):
        priced_df = exports_df.join(
            materializer.store(levels_df), _EXPORTER_KEY
        ).withColumn("world_price", world_price)
        levels_df = priced_df.groupBy(_EXPORTER_KEY).agg(
            usd, level.alias("price_level")
        )
    return levels_df
