"""Link large groups of near-duplicates using a similarity lower bound instead of pairwise comparisons.

A hot bucket (`crowd`) holds the rows of an anchor that has too many for one block. Its *core* is the set of columns
present in most of those rows. Two rows containing a and b of the core's w shingles share at least a + b - w. Testing
this bound against the threshold reduces to one term per row, its *slack*: two rows are guaranteed to match if their
slacks sum to 0 or more. Each row is therefore compared with only one core. The bound holds for any set of columns,
so a poor core affects performance but not correctness.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.tiles import LINKS_SCHEMA
from tidebook.operators.skew import join_summary
from tidebook.session import create_report_df


def find_similarity_groups(
    df: DataFrame,
    threshold_pct: int,
    max_bucket_size: int,
    require_clique: bool,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the members of similarity groups: sets of rows that need no pairwise comparison with each other.

    Each member has its `key`, the group's smallest key as `root`, and the document count of the group's other rows as
    `partners`. With `require_clique`, every row matches every other, so `partners` is the exact match count within
    the group. Otherwise every row matches the one with the highest slack, which tolerates twice as many edits and
    is sufficient for connected components.
    """
    hot_buckets = store(
        df.groupBy("anchor")
        .agg(F.count("*").alias("members"))
        .where(F.col("members") > max_bucket_size)
    )
    if hot_buckets.isEmpty():
        return create_report_df(df.sparkSession, [], LINKS_SCHEMA)
    slacks = store(
        _compute_slacks(df, store(_find_core_columns(df, hot_buckets)), threshold_pct)
    )
    if require_clique:
        members = slacks.where("slack >= 0")
    else:
        max_slacks = slacks.groupBy("crowd").agg(F.max("slack").alias("hub_slack"))
        members = join_summary(slacks, max_slacks, ["crowd"]).where(
            "slack + hub_slack >= 0"
        )
    groups = members.groupBy("crowd").agg(
        F.min("key").alias("root"), F.sum("copies").alias("documents")
    )
    match_count = (F.col("documents") - F.col("copies")).alias("partners")
    return store(
        join_summary(members, groups, ["crowd"]).select("key", "root", match_count)
    )


def _find_core_columns(df: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Return each `column` present in more than half of a hot bucket's rows, with its `weight`."""
    entry = F.inline(F.arrays_zip("columns", "weights")).alias("column", "weight")
    entries = join_summary(df, hot_buckets, ["anchor"]).select(
        F.col("anchor").alias("crowd"), "members", entry
    )
    return (
        entries.groupBy(entries.columns)
        .count()
        .where("2 * count > members")
        .drop("count")
    )


def _compute_slacks(df: DataFrame, cores: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute each row's slack against the largest hot bucket whose core contains the row's anchor.

    This also captures near-duplicates that have a different anchor because an edit changed the bucket's anchor shingle.
    """
    largest_bucket = F.max_by("crowd", F.struct("members", "crowd")).alias("crowd")
    anchor_buckets = cores.groupBy(F.col("column").alias("anchor")).agg(largest_bucket)
    group_cols = ["crowd", "key", "size", "copies"]
    entries = join_summary(df, anchor_buckets, ["anchor"]).select(
        *group_cols, F.explode("columns").alias("column")
    )
    overlaps = (
        join_summary(entries, cores, ["crowd", "column"])
        .groupBy(group_cols)
        .agg(F.sum("weight").alias("inside"))
    )
    core_sizes = cores.groupBy("crowd").agg(F.sum("weight").alias("whole"))
    slack = (100 + threshold_pct) * (
        2 * F.col("inside") - F.col("whole")
    ) - 2 * threshold_pct * F.col("size")
    return join_summary(overlaps, core_sizes, ["crowd"]).select(
        "crowd", "key", "copies", slack.alias("slack")
    )
