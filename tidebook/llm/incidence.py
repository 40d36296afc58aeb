"""Build the sparse document-shingle incidence matrix, reduced to what is needed to compute pairwise overlaps.

Shingles that occur in only one document contribute to no overlap and are dropped. Shingles that occur in exactly the
same documents are merged into one column, weighted by their count. Two near-duplicates of any length therefore share
only a few columns, and all overlaps remain exact.

Both steps collect each shingle's documents in one shard, which does not scale to very common shingles. These are
detected by sampling and kept as separate columns. The outcome of sampling does not affect any overlap.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm import packets
from tidebook.llm.frames import make_row_udf

# Target number of entries per shard. A shingle counts as common if it would fill a fifth of a shard.
SHARD_ENTRIES = 1_000_000
# Cap on the common shingles sent to each task (9 MB). Any beyond the cap are treated as ordinary shingles.
_MAX_COMMON_SHINGLES = 1_000_000
_SAMPLE_OCCURRENCES = 50

_ENTRY_TYPE = "struct<level: tinyint, column: long, weight: long>"


@dataclass(frozen=True)
class Shingler:
    """Splits texts into `width`-word shingles. Stores the sorted `common` hashes and their frequency `levels`."""

    width: int
    common: np.ndarray
    levels: np.ndarray

    @classmethod
    def fitted(cls, texts: DataFrame, width: int, shard_entries: int) -> "Shingler":
        """Fit a shingler by detecting common shingles in a sample of the texts."""
        threshold = shard_entries / 5
        fraction = min(1.0, _SAMPLE_OCCURRENCES / threshold)
        shingle_udf = make_row_udf(
            lambda: lambda text: shingles(text, width).view(np.int64), "array<long>"
        )
        sampled = texts.sample(fraction, seed=0).select(
            shingle_udf("text").alias("shingles")
        )
        doc_freqs = (
            sampled.select(F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .count()
        )
        common = (
            doc_freqs.where(F.col("count") > threshold * fraction)
            .orderBy(F.desc("count"))
            .limit(_MAX_COMMON_SHINGLES)
        )
        hashes, counts = (column.to_numpy() for column in common.toArrow().columns)
        order = hashes.view(np.uint64).argsort()
        return cls(
            width,
            hashes.view(np.uint64)[order],
            _frequency_level(counts[order] / fraction),
        )

    def split(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of a text's ordinary shingles and the indices of its common shingles in `common`."""
        hashes = shingles(text, self.width)
        indices = self.common.searchsorted(hashes)
        is_common = self.common.searchsorted(hashes, side="right") > indices
        return hashes[~is_common], indices[is_common]

    def outline(self, text: bytes) -> tuple[int, list[tuple[int, int, int]]]:
        """Return a text's distinct shingle count and the matrix entries for its common shingles."""
        ordinary, indices = self.split(text)
        entries = zip(
            self.levels[indices].tolist(),
            self.common[indices].view(np.int64).tolist(),
            strict=True,
        )
        return len(ordinary) + len(indices), [
            (level, column, 1) for level, column in entries
        ]


def shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. A text under `width` words is one shingle, unless it has no words."""
    words = packets.hash_words(text)
    hashes = words
    for shift in range(1, min(width, len(words))):
        hashes = packets.extend(hashes[:-1], words[shift:])
    hashes = np.sort(hashes)
    return hashes[packets.run_starts(hashes)]


def build_incidence_matrix(
    texts: DataFrame,
    width: int,
    store: Callable[[DataFrame], DataFrame],
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Build the matrix from rows with a unique `key` and a binary `text`; `store` materializes intermediate results.

    `text` is replaced by the `size` of its shingle set and its `entries`, sorted from rarest to most common column.
    An entry's `level` is the log2 of its column's document frequency, rounded up.
    """
    shingler = Shingler.fitted(texts, width, shard_entries)
    summary_udf = make_row_udf(
        lambda: shingler.outline, f"size long, common array<{_ENTRY_TYPE}>"
    )
    summaries = store(
        texts.withColumn("text", summary_udf("text")).select("*", "text.*").drop("text")
    )
    total_entries = summaries.agg(F.sum("size")).first()[0] or 0
    n_shards = max(
        math.ceil(total_entries / shard_entries),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        shingle_sets = (
            (key.as_py(), shingler.split(text.as_py())[0]) for key, text in rows
        )
        for block in packets.batched(
            shingle_sets, lambda doc: len(doc[1]) + 10, shard_entries
        ):
            yield _build_postings(sorted(block, key=lambda doc: doc[0]), n_shards)

    postings = texts.select("key", "text").mapInArrow(
        emit_postings, "shard long, shingles binary, key_steps binary"
    )
    merged = postings.groupBy("shard").applyInArrow(
        _merge_columns, "key long, level tinyint, column long, weight long"
    )
    weighted = merged.groupBy("key", "level", "column").agg(
        F.sum("weight").alias("weight")
    )
    shared = weighted.groupBy("key").agg(
        F.collect_list(F.struct("level", "column", "weight")).alias("shared")
    )
    entries = F.sort_array(F.concat(F.coalesce("shared", F.array()), "common"))
    return (
        summaries.join(shared, "key", "left")
        .withColumn("entries", entries)
        .drop("shared", "common")
    )


def _frequency_level(doc_freqs: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(doc_freqs)).astype(np.int8)


def _build_postings(
    block: list[tuple[int, np.ndarray]], n_shards: int
) -> pa.RecordBatch:
    """Pack postings into one row per shard, with shingle hashes and delta-encoded document keys."""
    keys, shingle_sets = zip(*block, strict=True)
    hashes = np.concatenate(shingle_sets)
    order, shard_ids, bounds = packets.deal(hashes, n_shards)
    posting_keys = np.repeat(keys, list(map(len, shingle_sets)))[order]
    deltas = np.diff(posting_keys, prepend=0)
    deltas[bounds[:-1]] = posting_keys[bounds[:-1]]
    packed = packets.pack_hashes(hashes[order], bounds), packets.pack_varints(
        deltas, bounds
    )
    return pa.record_batch([shard_ids, *packed], ["shard", "shingles", "key_steps"])


def _merge_columns(postings: pa.Table) -> pa.Table:
    """Merge shared shingles into columns keyed by a hash of their document set, which is consistent across shards."""
    hashes = packets.unpack_hashes(postings["shingles"])
    sizes = packets.hashes_per_cell(postings["shingles"])
    prefix_sums = np.cumulative_sum(
        packets.unpack_varints(postings["key_steps"]), include_initial=True
    )
    keys = prefix_sums[1:] - prefix_sums[sizes.cumsum() - sizes].repeat(sizes)

    order = hashes.argsort()
    doc_freqs = np.diff(packets.run_starts(hashes[order]), append=len(order))
    keys, doc_freqs = (
        keys[order[(doc_freqs > 1).repeat(doc_freqs)]],
        doc_freqs[doc_freqs > 1],
    )
    columns = np.add.reduceat(
        packets.mix64(keys.view(np.uint64)), doc_freqs.cumsum() - doc_freqs
    ).view(np.int64)

    # Keep one representative shingle per column, weighted by the number of shingles merged.
    _, first_indices, counts = np.unique(columns, return_index=True, return_counts=True)
    weights = np.zeros(len(columns), np.int64)
    weights[first_indices] = counts
    per_shingle = {
        "level": _frequency_level(doc_freqs),
        "column": columns,
        "weight": weights,
    }
    entries = pa.table(
        {"key": keys}
        | {name: values.repeat(doc_freqs) for name, values in per_shingle.items()}
    )
    return entries.filter((weights > 0).repeat(doc_freqs))
