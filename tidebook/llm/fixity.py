"""Audit WARC archive replicas with Merkle trees and locate the damaged records in each replica.

Each bottom-level node of a replica's tree hashes the records that start in one offset range, in order and with their
offsets. Each higher node hashes its children in order. Replicas with equal roots are byte-identical. Where roots
differ, the audit descends level by level into the mismatched children and compares records only in the ranges
it reaches. Fan-out is bounded, so the tree scales to archives of any size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.frames import integer_divide
from tidebook.llm.warc import hash_records
from tidebook.operators.skew import join_summary
from tidebook.sources.folders import materialize, workspace

_REPLICA_KEY = ["archive", "replica"]


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree dimensions: the bytes covered by each bottom-level node and the fan-out of the higher nodes."""

    range_bytes: int = 1 << 16
    fan_out: int = 32


def audit(
    files_df: DataFrame, replicas: Sequence[str], shape: TreeShape = TreeShape()
) -> DataFrame:
    """Compare the given replicas of every archive in `files_df`, which holds input rows for `warc.hash_records`.

    Returns one row per replica (`archive`, `replica`, `root`, `n_records`) and `finding`, with the `record_id`,
    `target_uri`, `offset` and `length` of the affected record:

    - `corrupt`: the record fails its digest check. `unreadable`: the bytes cannot be parsed as a record.
    - `altered`: the record's content is outvoted by other replicas. `disputed`: the vote is tied.
    - `missing`: absent here but present in at least half of the replicas, whose offset is reported.
      `extra`: present in fewer than half.
    - `moved`: at least as many replicas agree on a different offset. Omitted when damage explains the shift:
      damage to this replica or, if the vote is tied, to any replica.
    - `intact`: the single row for a replica with no findings.

    An absent or empty replica has a null root, and its records are reported as missing. Damage common to all
    replicas is not reported; use the `state` column of `warc.hash_records` for that. Duplicate rows count once,
    and rows from unlisted replicas are ignored. An archive with no records produces no rows.
    """
    replicas = sorted(set(replicas))
    with workspace() as store:
        records_df = store(
            hash_records(files_df.where(F.col("replica").isin(replicas)))
        )
        levels = build_merkle_levels(records_df, shape, store)

        mismatched_df = _find_mismatched_nodes(levels[-1], len(replicas))
        for level_df in reversed(levels[:-1]):
            mismatched_df = _find_mismatched_nodes(
                _filter_by_suspect_parents(
                    level_df, "node", shape.fan_out, mismatched_df
                ),
                len(replicas),
            )
        findings_df = store(
            _vote_on_records(
                _filter_by_suspect_parents(
                    records_df, "offset", shape.range_bytes, mismatched_df
                ).distinct(),
                replicas,
            )
        )
        damage_df = findings_df.where("finding != 'moved'")
        damaged_replicas_df = damage_df.groupBy("archive").agg(
            F.collect_set("replica").alias("damaged")
        )
        is_explained = F.col("damaged").isNotNull() & (
            F.col("is_tie") | F.array_contains("damaged", F.col("replica"))
        )
        moved_df = join_summary(
            findings_df.where("finding = 'moved'"),
            damaged_replicas_df,
            ["archive"],
            "left",
        ).where(~is_explained)

        roots_df = levels[-1].select(
            *_REPLICA_KEY, F.lower(F.hex("hash")).alias("root"), "n_records"
        )
        replicas_df = (
            roots_df.select("archive")
            .distinct()
            .withColumn("replica", _explode_replicas(replicas))
            .join(roots_df, _REPLICA_KEY, "left")
        )
        issues_df = store(
            damage_df.unionByName(moved_df.drop("damaged")).drop("is_tie")
        )
        intact_df = replicas_df.join(
            issues_df.select(*_REPLICA_KEY).distinct(), _REPLICA_KEY, "left_anti"
        )
        report_df = replicas_df.join(issues_df, _REPLICA_KEY).unionByName(
            intact_df, allowMissingColumns=True
        )
        return materialize(report_df.fillna({"n_records": 0, "finding": "intact"}))


def build_merkle_levels(
    records_df: DataFrame,
    shape: TreeShape = TreeShape(),
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> list[DataFrame]:
    """Build all replicas' trees bottom-up, one DataFrame per level: `archive`, `replica`, `node`, `hash`, `n_records`.

    A node with one child inherits that child's hash, so a root does not depend on the size of other archives.
    """
    leaf_hash = F.unhex(
        F.sha2(
            F.concat(F.format_string("record %d ", "offset").cast("binary"), "sha256"),
            256,
        )
    )
    is_record = (F.col("state") != "unreadable").cast("long")
    leaves_df = records_df.select(
        *_REPLICA_KEY,
        F.col("offset").alias("node"),
        leaf_hash.alias("hash"),
        is_record.alias("n_records"),
    )
    levels = [store(_build_parent_nodes(leaves_df, shape.range_bytes))]
    max_node = levels[0].agg(F.max("node")).first()[0]
    while max_node:
        levels.append(store(_build_parent_nodes(levels[-1], shape.fan_out)))
        max_node //= shape.fan_out
    return levels


def _build_parent_nodes(nodes_df: DataFrame, bucket_size: int) -> DataFrame:
    parents_df = nodes_df.groupBy(
        *_REPLICA_KEY, integer_divide(F.col("node"), bucket_size).alias("parent")
    ).agg(
        F.sort_array(
            F.collect_set(F.struct("node", F.hex("hash").alias("hash"), "n_records"))
        ).alias("children")
    )
    hashes = F.col("children.hash")
    parent_hash = F.when(F.size(hashes) == 1, hashes[0]).otherwise(
        F.sha2(F.array_join(hashes, " "), 256)
    )
    n_records = F.aggregate(
        "children.n_records", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    return parents_df.select(
        *_REPLICA_KEY, "parent", F.unhex(parent_hash), n_records
    ).toDF(*nodes_df.columns)


def _find_mismatched_nodes(nodes_df: DataFrame, n_replicas: int) -> DataFrame:
    """Return the nodes that are missing from a replica or whose hashes differ across replicas."""
    is_mismatch = (F.count("*") < n_replicas) | (F.min("hash") != F.max("hash"))
    compared_df = nodes_df.groupBy("archive", "node").agg(is_mismatch.alias("differs"))
    return compared_df.where("differs").select("archive", F.col("node").alias("parent"))


def _filter_by_suspect_parents(
    df: DataFrame, position_col: str, bucket_size: int, mismatched_df: DataFrame
) -> DataFrame:
    with_parent_df = df.withColumn(
        "parent", integer_divide(F.col(position_col), bucket_size)
    )
    return with_parent_df.join(mismatched_df, ["archive", "parent"], "left_semi").drop(
        "parent"
    )


def _explode_replicas(replicas: Sequence[str]) -> Column:
    return F.explode(F.lit(list(replicas)).cast("array<string>"))


def _vote_on_records(records_df: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Classify each record by a vote across replicas. Match by id, since lost bytes shift all later offsets."""
    is_valid = F.col("state") == "sound"
    # Records with the same id in a replica are evaluated as a group, represented by a damaged record if there is one.
    representative = F.max(
        F.struct(
            (~is_valid).alias("damaged"),
            "offset",
            "length",
            "state",
            "record_id",
            "target_uri",
        )
    )
    checksum = F.sum(F.xxhash64("sha256").cast("decimal(28, 0)"))
    unreadable_key = F.when(
        F.col("state") == "unreadable", F.format_string("unreadable at %d", "offset")
    )
    copies_df = records_df.groupBy(
        *_REPLICA_KEY,
        F.coalesce(unreadable_key, "record_id", F.hex("sha256")).alias("record"),
    ).agg(
        representative.withField("version", checksum)
        .withField("replica", F.col("replica"))
        .alias("copy")
    )
    by_record_df = copies_df.groupBy("archive", "record").agg(
        F.sort_array(F.collect_list("copy")).alias("copies")
    )

    copies, own_copy = F.col("copies"), F.col("own")
    by_replica_df = by_record_df.withColumn(
        "replica", _explode_replicas(replicas)
    ).withColumn(
        "own", F.get(F.filter(copies, lambda copy: copy.replica == F.col("replica")), 0)
    )

    def vote_margin(field: str) -> Column:
        """Return the vote margin of this copy's value over the best alternative. Only undamaged copies vote."""

        def count_votes(value: Column) -> Column:
            return F.size(
                F.filter(copies, lambda copy: ~copy.damaged & (copy[field] == value))
            )

        other_votes = F.transform(
            copies,
            lambda copy: F.when(
                copy[field] != own_copy[field], count_votes(copy[field])
            ).otherwise(0),
        )
        return count_votes(own_copy[field]) - F.array_max(other_votes)

    is_expected = 2 * F.size(copies) >= len(replicas)
    finding = (
        F.when(
            own_copy.isNull(),
            F.when(is_expected & (copies[0].state != "unreadable"), "missing"),
        )
        .when(own_copy.damaged, own_copy.state)
        .when(~is_expected, "extra")
        .when(vote_margin("version") < 0, "altered")
        .when(vote_margin("version") == 0, "disputed")
        .when(vote_margin("offset") <= 0, "moved")
    )
    result_cols = {
        "finding": finding,
        "is_tie": vote_margin("offset") == 0,
        "copy": F.coalesce(own_copy, copies[0]),
    }
    detail_cols = [
        f"copy.{name}" for name in ("record_id", "target_uri", "offset", "length")
    ]
    return (
        by_replica_df.withColumns(result_cols)
        .dropna(subset="finding")
        .select(*_REPLICA_KEY, "finding", "is_tie", *detail_cols)
    )
