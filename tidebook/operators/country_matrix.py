"""Pairwise country comparisons across all commodities, without generating a row per commodity and pair.

Commodities are hash-partitioned into slices of bounded size. Each task pivots its slice into a commodity-by-country
matrix and reduces it to a country-by-country matrix, and Spark sums the partial results. Each commodity is a single
matrix row, however common it is. A few hundred countries are expected; with thousands, each task handles one band.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_KEY = ["slice", "band"]

_CELLS_PER_SLICE = 500_000
_ELEMENTS_PER_MATRIX = 2_000_000


@dataclass(frozen=True)
class Tiling:
    """The number of commodity partitions (`slices`) and country partitions (`bands`)."""

    slices: int
    bands: int

    @classmethod
    def fitting(cls, cells: DataFrame, period: str) -> "Tiling":
        """Count the cells and choose a tiling in which each tile's rows and matrices fit in task memory."""
        sizes = cells.groupBy(period).agg(
            F.count("*").alias("cells"), F.count_distinct("country_un_code").alias("n")
        )
        max_cells, max_countries = (
            size or 0 for size in sizes.agg(F.max("cells"), F.max("n")).first()
        )
        return cls(
            max_cells // _CELLS_PER_SLICE + 1,
            max_countries**2 // _ELEMENTS_PER_MATRIX + 1,
        )

    def by_commodity(self, cells: DataFrame) -> DataFrame:
        """Assign each cell to a slice by commodity hash and replicate it across all bands."""
        sliced = cells.withColumn(
            "slice", _hash_bucket(self.slices, "commodity_fao_code")
        )
        return sliced.withColumn("band", _explode_buckets(self.bands))

    def by_country(self, df: DataFrame, country_column: str) -> DataFrame:
        """Assign each row to a band by country hash and replicate it across all slices."""
        return df.withColumn(
            "band", _hash_bucket(self.bands, country_column)
        ).withColumn("slice", _explode_buckets(self.slices))


def aggregate_country_pairs(
    cells: DataFrame,
    period: str,
    input_columns: Sequence[str],
    reduce_block: Callable[..., Sequence[np.ndarray]],
    output_columns: Sequence[str],
    tiling: Tiling,
) -> DataFrame:
    """Sum pairwise country metrics over all commodities in each period.

    Args:
        cells: One row per `period`, `country_un_code` and `commodity_fao_code`, all non-null.
        period: Name of the integer period column.
        input_columns: Columns to pivot into matrices, with 0 for missing cells and countries sorted by code.
        reduce_block: Takes the indices of a band's countries and the input matrices for a block of commodities.
            Returns a matrix per output, with a row for each country in the band and a column for every country.
        output_columns: Names of the summed metrics. A pair is included only where the first metric is nonzero.
        tiling: How the work is partitioned across tasks. Does not affect the result.

    Returns:
        A DataFrame with `period`, `country_a`, `country_b` and the output columns.
    """
    num_bands = tiling.bands

    def reduce_tile(tile: pd.DataFrame) -> pd.DataFrame:
        countries = pd.Index(sorted(tile["country_un_code"].unique()))
        band_idx = np.arange(tile["band"].iloc[0], len(countries), num_bands)
        sums = sum(
            np.stack(reduce_block(band_idx, *matrices))
            for _, matrices in iter_matrix_blocks(tile, countries, input_columns)
        )
        a, b = np.nonzero(sums[0])
        pairs = {
            period: tile[period].iloc[0],
            "country_a": countries[band_idx[a]],
            "country_b": countries[b],
        }
        return pd.DataFrame(
            pairs | dict(zip(output_columns, sums[:, a, b], strict=True))
        )

    fields = [
        f"{period} bigint",
        "country_a string",
        "country_b string",
        *[f"{name} double" for name in output_columns],
    ]
    return (
        tiling.by_commodity(
            cells.select(
                period, "country_un_code", "commodity_fao_code", *input_columns
            )
        )
        .groupBy(period, *TILE_KEY)
        .applyInPandas(reduce_tile, ", ".join(fields))
        .groupBy(period, "country_a", "country_b")
        .agg(*[F.sum(name).alias(name) for name in output_columns])
    )


def iter_matrix_blocks(
    cells: pd.DataFrame, countries: pd.Index, columns: Sequence[str]
) -> Iterator[tuple[pd.Index, np.ndarray]]:
    """Yield blocks of sorted commodity codes, each with a commodity-by-country matrix per column."""
    row_idx, commodities = pd.factorize(cells["commodity_fao_code"], sort=True)
    col_idx = countries.get_indexer(cells["country_un_code"])
    values = cells[list(columns)].to_numpy(float).T
    block_size = max(1, _ELEMENTS_PER_MATRIX // len(countries))
    for start in range(0, len(commodities), block_size):
        block = commodities[start : start + block_size]
        in_block = (start <= row_idx) & (row_idx < start + block_size)
        matrices = np.zeros((len(columns), len(block), len(countries)))
        matrices[:, row_idx[in_block] - start, col_idx[in_block]] = values[:, in_block]
        yield block, matrices


def _hash_bucket(num_buckets: int, column: str) -> Column:
    return F.pmod(F.hash(column), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
