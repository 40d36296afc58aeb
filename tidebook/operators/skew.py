"""Mitigate data skew by spreading hot keys across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.operators.combine import stack
from tidebook.session import default_settings
from tidebook.sources.folders import SMALL_PARTITION_SETTINGS, materialize

# Groups with more rows than this are spread over several tasks.
HOT_GROUP_ROWS = 500_000

# Up to this many matches per key, join output scales with the left side, which adaptive execution (AQE) can split.
_FEW_MATCHES_THRESHOLD = 32
# Expected number of sampled rows for a group exactly at the hot group threshold.
_HOT_KEY_SAMPLE_HITS = 100


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate with one row per key, while still allowing AQE to split skewed partitions.

    AQE splits a skewed join only if both sides come directly from a shuffle, which is not true of an aggregate
    already partitioned by the join key. A rebalance hint adds that shuffle when the summary may be too large
    to broadcast.
    """
    return df.join(
        summary if is_broadcastable(summary) else summary.hint("rebalance"),
        list(keys),
        how,
    )


def skew_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    merge: bool = False,
    hot_rows: int = HOT_GROUP_ROWS,
    join: Callable[[DataFrame, DataFrame, list[str], str], DataFrame] | None = None,
) -> DataFrame:
    """Left join two DataFrames, handling skewed keys on either or both sides.

    AQE splits only the left side, based on its size in bytes, but a key with m left rows and n right rows produces
    m x n rows. Both sides are therefore counted for every key with many matches, and keys with more than `hot_rows`
    output rows are salted into tiles of that size. Set `merge` for two fact tables, to use a sort-merge join instead
    of a broadcast. If `join` is given, it is used for the keys that are not hot.
    """
    join, keys = join or (_merge_join if merge else DataFrame.join), list(keys)
    with default_settings(left.sparkSession, SMALL_PARTITION_SETTINGS):
        grids = _plan_salt_grids(left, right, keys, hot_rows)
    if grids is None:
        return join(left, right, keys, "left")
    regular_df = join(
        *(side.join(grids, keys, "left_anti") for side in (left, right)), keys, "left"
    )
    salted_left = _salt_and_replicate(left, grids, keys, "down", "across")
    salted_right = _salt_and_replicate(right, grids, keys, "across", "down")
    return regular_df.unionByName(
        salted_left.join(salted_right, [*keys, "down", "across"]).drop("down", "across")
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into regular groups and hot groups too large for one task (None if there are no hot groups).

    Each group goes entirely to exactly one output; only the choice of output depends on an estimate. Group sizes
    are estimated by sampling, which needs a scan of the key columns and a minimal shuffle.
    """
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / hot_rows)
    sample_counts = (
        df.select(*keys).dropna().sample(fraction, seed=0).groupBy(*keys).count()
    )
    hot_keys = materialize(
        sample_counts.where(F.col("count") > hot_rows * fraction).select(*keys)
    )
    if hot_keys.isEmpty():
        return df, None
    return df.join(hot_keys, list(keys), "left_anti"), df.join(
        hot_keys, list(keys), "left_semi"
    )


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: list[str], hot_rows: int
) -> DataFrame | None:
    """Return the hot keys with their left (`down`) and right (`across`) salt counts, or None if no key is hot.

    Tiles are kept as square as possible to minimize replication. The initial count shuffles only key hashes.
    """
    key_hash = F.xxhash64(*keys).alias("key_hash")
    candidates = (
        right.dropna(subset=keys)
        .groupBy(key_hash)
        .count()
        .where(F.col("count") > min(_FEW_MATCHES_THRESHOLD, hot_rows))
    )
    if candidates.isEmpty():
        return None
    tagged_keys = stack(
        side.select(*keys, key_hash, F.lit(1).alias(name))
        for name, side in (("m", left), ("n", right))
    )
    tagged_keys = tagged_keys.join(
        materialize(candidates), "key_hash", "left_semi"
    ).dropna(subset=keys)
    left_count = F.greatest(F.count("m"), F.lit(1)).cast("double")
    right_count = F.count("n")
    num_tiles = F.ceil(left_count * right_count / hot_rows)
    left_salts = F.least(
        F.ceil(F.sqrt(F.try_divide(num_tiles * left_count, right_count))), num_tiles
    )
    grids = tagged_keys.groupBy(keys).agg(
        left_salts.alias("down"),
        F.ceil(F.try_divide(num_tiles, left_salts)).alias("across"),
    )
    grids = materialize(grids.where("down * across > 1"))
    return None if grids.isEmpty() else grids


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, keys: list[str], salt_axis: str, replica_axis: str
) -> DataFrame:
    """Salt the rows of hot keys along one grid axis and replicate them along the other."""

    def explode_salts(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    # Duplicate rows differ only by position. Materializing pins it, so salts are deterministic across task retries.
    hot_df = materialize(df.join(grids, keys))
    position = F.hash("_metadata.file_name") + F.col("_metadata.row_index")
    salted_df = hot_df.withColumn(
        salt_axis, F.pmod(position, F.col(salt_axis))
    ).withColumn(replica_axis, explode_salts(replica_axis))
    # An explicit partition count stops AQE from coalescing partitions that are small in bytes.
    return salted_df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *keys,
        "down",
        "across",
    )


def _merge_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Sort-merge join with a key hash as the leading sort key, which avoids most string comparisons."""
    left, right = (side.withColumn("key_hash", F.hash(*keys)) for side in (left, right))
    return left.join(right.hint("merge"), ["key_hash", *keys], how).drop("key_hash")


def _estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, derived from file sizes without running a job."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()
