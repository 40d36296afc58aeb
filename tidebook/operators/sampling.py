"""Deterministic stratified sampling with a fixed sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.operators.ranking import top_n_per_group

_UNIFORM_BITS = 52


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows from each stratum without replacement, keeping all rows of smaller strata.

    Adds `stratum_rows` and `sample_weight`, the number of input rows each sampled row represents. Every row gets a
    random waiting time and the smallest are selected. The times derive from a hash of the row and the seed, so the
    sample is independent of partitioning and retries. Duplicate rows each get their own waiting time.
    """
    if size < 1:
        raise ValueError("The sample size must be at least 1.")
    columns = df.columns
    distinct_df = (
        df.groupBy(columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("stratum", F.struct(*strata))
    )
    stratum_sizes = distinct_df.groupBy("stratum").agg(
        F.sum("copies").alias("stratum_rows")
    )
    row_hash = F.xxhash64(F.lit(seed), *columns, *[F.isnull(name) for name in columns])
    order_by = ["waiting_time", *columns]

    # A distinct row can be sampled only if its minimum waiting time is among the `size` smallest in its stratum.
    candidates = top_n_per_group(
        distinct_df.withColumn("waiting_time", _exponential_gap(row_hash, F.lit(1))),
        strata,
        order_by,
        size,
    )
    waiting_time = F.aggregate(
        F.sequence(F.lit(1), "copy_no"),
        F.lit(0.0),
        lambda acc, i: acc + _exponential_gap(row_hash, i),
    )
    copies = candidates.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(size))))
    )
    sample = top_n_per_group(
        copies.withColumn("waiting_time", waiting_time), strata, order_by, size
    ).join(stratum_sizes, "stratum")
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return sample.select(*columns, "stratum_rows", weight.alias("sample_weight"))


def _exponential_gap(row_hash: Column, copy_no: Column) -> Column:
    """Return the gap between the `copy_no`-th smallest waiting time of a row's duplicates and the previous one.

    Gaps between exponential order statistics are themselves exponential, with a rate equal to the number of remaining
    duplicates (Renyi, 1953). This gives the exact smallest times without generating one for every duplicate.
    """
    bits = F.shiftrightunsigned(
        F.xxhash64(row_hash, copy_no.cast("bigint")), 64 - _UNIFORM_BITS
    )
    return -F.log((bits + 0.5) / 2.0**_UNIFORM_BITS) / (F.col("copies") - copy_no + 1)
