"""Select the top N rows overall or per group, with their rank in `place`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALTS = 64


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`. Each task emits at most `n` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, for groups of any size.

    Spark applies a window group limit before the shuffle, but only when `n` is below a threshold. For larger `n`,
    the groups are salted and limited per salt first.
    """

    def limit_per_group(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return input_df.withColumn("place", rank).where(F.col("place") <= n)

    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, [*keys, F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALTS))]
        )
    return limit_per_group(df, keys)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key. As an aggregate, it emits one row per key per task."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("greatest")
    )
    return max_rows.select(*keys, "greatest.*").select(df.columns)
