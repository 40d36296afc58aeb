"""Partition rows by year so that one shuffle serves both a join or aggregation and the subsequent write.

Rows are ordered by year and a hash bucket of a key, then split into equal-sized partitions. Each task writes to
few years, a large year is written by many tasks, and rows with the same year and key are co-located.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.operators.skew import is_broadcastable

SHARE = "share"
# Target rows per partition. The partition count scales with the input, so per-task sorts and aggregations stay bounded.
SHARE_ROWS = 1_000_000

_MIN_SHARE_ROWS = 40_000
_MIN_BUCKETS = 1024
_YEAR_EXPR = "coalesce(trade_year, 0L)"


@dataclass(frozen=True)
class PartitionPlan:
    """Maps each year and hash bucket of `key` to one of `count` partitions. Create one with `plan_partitions`.

    Attributes:
        spans: A map from each year to its `start` offset and its `step` per bucket, both measured in partitions.
        crowded: True for rows in hot buckets too large for one task; None if there are none. These rows must
            bypass the plan and use Spark's own joins and aggregations, which split or partially aggregate hot keys.
    """

    key: str
    count: int
    bucket: Column
    spans: Column
    crowded: Column | None

    def assign(self, df: DataFrame) -> DataFrame:
        """Filter out rows in hot buckets and add the partition ID column `share`."""
        regular_df = df if self.crowded is None else df.where(~self.crowded)
        return regular_df.withColumn(
            SHARE, self._share_in(F.try_element_at(self.spans, F.expr(_YEAR_EXPR)))
        )

    def deal(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition by the assigned partition ID. Operations whose keys include `share` need no further shuffle."""
        return assigned_df.repartitionById(self.count, SHARE)

    def join(
        self, left: DataFrame, right: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        """Co-partition and join two outputs of `assign`. The join keys must include the year and `key`."""
        return self._merge(self.deal(left), self.deal(right), keys, how)

    def look_up(
        self, partitioned_df: DataFrame, lookup: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        """Join a lookup on `key` without reshuffling `partitioned_df`. A large lookup is replicated for each year."""
        if is_broadcastable(lookup):
            return partitioned_df.join(lookup, keys, how)
        partition_ids = F.array_distinct(
            F.transform(F.map_values(self.spans), self._share_in)
        )
        return self._merge(
            partitioned_df,
            self.deal(lookup.withColumn(SHARE, F.explode(partition_ids))),
            keys,
            how,
        )

    def _share_in(self, span: Column) -> Column:
        return F.coalesce(
            (span["start"] + span["step"] * self.bucket).cast("int"), F.lit(0)
        )

    def _merge(
        self, left: DataFrame, right: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        """Sort-merge join on a hash of `key` first, which is fast and clusters rows with the same lookup names."""
        left, right = (
            side.withColumn("key_hash", F.xxhash64(self.key)) for side in (left, right)
        )
        return left.join(
            right.hint("merge"), list(dict.fromkeys(["key_hash", *keys, SHARE])), how
        ).drop("key_hash")


def plan_partitions(
    df: DataFrame, key: str, share_rows: int = SHARE_ROWS
) -> PartitionPlan:
    """Count the rows and plan partitions of up to about `share_rows` rows. Collects one row per year to the driver."""
    spark, count = df.sparkSession, F.col("count")
    num_buckets = max(_MIN_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    year = F.expr(_YEAR_EXPR)
    bucket = F.pmod(F.hash(key), F.lit(num_buckets))
    bucket_counts = df.groupBy(year.alias("year"), bucket.alias("bucket")).count()
    year_stats_df = bucket_counts.groupBy("year").agg(
        F.sum(F.when(count <= share_rows, count).otherwise(0)).alias("size"),
        F.collect_list(F.when(count > share_rows, F.xxhash64("year", "bucket"))).alias(
            "crowded"
        ),
    )
    year_stats = sorted(year_stats_df.collect()) or [(0, 0, [])]

    total_rows = max(1, sum(size for _, size, _ in year_stats))
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_rows // _MIN_SHARE_ROWS
    )
    num_partitions = max(min_partitions, math.ceil(total_rows / share_rows))
    row_offset = 0
    spans = []
    for trade_year, size, _ in year_stats:
        start = num_partitions * row_offset / total_rows
        step = num_partitions * size / total_rows / num_buckets
        spans.append(f"{trade_year}L, named_struct('start', {start}D, 'step', {step}D)")
        row_offset += size
    hot_bucket_hashes = [
        bucket_hash for _, _, hashes in year_stats for bucket_hash in hashes
    ]
    is_hot = (
        F.xxhash64(year, bucket).isin(hot_bucket_hashes) if hot_bucket_hashes else None
    )
    return PartitionPlan(
        key, num_partitions, bucket, F.expr(f"map({', '.join(spans)})"), is_hot
    )
