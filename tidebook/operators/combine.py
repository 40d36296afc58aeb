"""Union DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null.

    A union followed by a single aggregation matches two tables by key without a join: duplicate keys are
    partially aggregated before the shuffle and never fan out.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
