"""Remove duplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

1. A *window* is the shortest run of lines that meets the minimum size, scanning forwards or backwards from a line.
   Each window's minimum line hash is a fingerprint, so two copies of a qualifying run are guaranteed to share one.
2. Positions are joined on their fingerprints. Most fingerprints are unique and are filtered out here.
3. Each shared fingerprint is expanded, using the surrounding line hashes, to the windows that selected it.
   Each window is then joined with its earliest occurrence.
4. Later occurrences that overlap or are adjacent are merged into runs, which are removed.

Comparing against the earliest occurrence needs only an aggregation rather than an all-pairs comparison. A footer
that appears in a third of all documents therefore costs one row per occurrence.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidebook.llm.frames import (
    to_utf8_bytes,
    bind_once,
    replace_doc_text,
    make_row_udf,
    text_of,
    expand_struct,
)
from tidebook.operators.skew import join_summary
from tidebook.sources.folders import materialize, workspace

_HASH_BYTES = 16
_DOCUMENT_KEY = ["turn", "text_hash"]
_FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint: long, around: binary, "
    "windows: array<struct<skip: int, take: int, first_line: int, last_line: int>>>>"
)


@dataclass(frozen=True)
class MinRunSize:
    """Minimum size of a run to deduplicate: `lines` lines or `words` words. Shorter runs are always kept."""

    lines: int = 3
    words: int = 50


# Boilerplate is usually a single short line, such as a footer, which any larger threshold would miss.
EVERY_LINE = MinRunSize(lines=1)


def dedup_lines(docs: DataFrame, min_size: MinRunSize = MinRunSize()) -> DataFrame:
    """Remove from each `text` every run of lines of at least `min_size` that also starts at an earlier position.

    Adds `n_lines` (before removal), `n_removed_lines` and `removed_runs` (1-based `first_line` and `last_line`).
    Lines are split on LF and compared with surrounding whitespace stripped. Blank lines neither count towards nor
    break a run, and are kept or removed with the preceding line. The first occurrence of every line is kept.

    Positions are ordered by `doc_id`, then by line number. Null ids sort last, and different texts with the same id
    are ordered by hash. Rows with the same id and text are treated as one document and all get the same result.
    No rows are dropped, and null and empty texts are unchanged.
    """
    with workspace() as store:
        fingerprint_udf = make_row_udf(
            lambda: lambda text: compute_fingerprints(text, min_size),
            _FINGERPRINTS_SCHEMA,
        )
        fingerprints = docs.select(
            *_document_key_columns(), fingerprint_udf(to_utf8_bytes()).alias("chosen")
        )
        runs = materialize(
            _find_duplicate_runs(
                store(fingerprints.select(*_DOCUMENT_KEY, F.inline("chosen")))
            )
        )

    # The runs table grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting the texts.
    joined = docs.select(F.struct("*").alias("doc"), *_document_key_columns()).join(
        runs.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    )
    text = text_of("doc.text")
    removed_runs = F.coalesce("runs", F.array())
    metrics = F.struct(
        F.when(text == "", 0)
        .otherwise(F.size(F.split(text, "\n")))
        .cast("long")
        .alias("n_lines"),
        F.aggregate(
            removed_runs,
            F.lit(0),
            lambda acc, run: acc + run.last_line - run.first_line + 1,
        )
        .cast("long")
        .alias("n_removed_lines"),
        removed_runs.alias("removed_runs"),
    )
    doc = F.when(F.col("runs").isNull(), F.col("doc")).otherwise(
        replace_doc_text(joined, "doc", _remove_runs(text, F.col("runs")))
    )
    return expand_struct(
        joined.select(doc.alias("doc"), metrics.alias("figures")),
        F.col("figures"),
        keep="doc.*",
    )


def compute_fingerprints(text: bytes, min_size: MinRunSize) -> list[tuple]:
    """Return a text's fingerprints (window minima), each with its surrounding hashes and its windows' positions."""
    lines = [
        (line_number, line)
        for line_number, line in enumerate(map(bytes.strip, text.split(b"\n")), 1)
        if line
    ]
    hashes = [xxh3_128_digest(line) for _, line in lines]
    word_counts = [len(line.split(None, min_size.words)) for _, line in lines]
    backward_windows = (
        (len(word_counts) - end, len(word_counts) - start)
        for start, end in _shortest_runs(word_counts[::-1], min_size)
    )
    windows_by_min_index = defaultdict(list)
    for start, end in sorted(
        {*_shortest_runs(word_counts, min_size), *backward_windows}
    ):
        windows_by_min_index[min(range(start, end), key=hashes.__getitem__)].append(
            (start, end)
        )

    fingerprints = []
    line_numbers = [*(line_number for line_number, _ in lines), text.count(b"\n") + 2]
    for min_index, windows in windows_by_min_index.items():
        span_start, span_end = windows[0][0], windows[-1][1]
        positions = [
            (
                start - span_start,
                end - start,
                line_numbers[start],
                line_numbers[end] - 1,
            )
            for start, end in windows
        ]
        fingerprints.append(
            (
                int.from_bytes(hashes[min_index][8:], signed=True),
                b"".join(hashes[span_start:span_end]),
                positions,
            )
        )
    return fingerprints


def _shortest_runs(
    word_counts: Sequence[int], min_size: MinRunSize
) -> Iterator[tuple[int, int]]:
    """Yield, for each starting line, the shortest run that meets `min_size`."""
    start = total_words = 0
    for end, count in enumerate(word_counts, 1):
        total_words += count
        while start < end and (
            end - start >= min_size.lines or total_words >= min_size.words
        ):
            yield start, end
            total_words -= word_counts[start]
            start += 1


def _document_key_columns() -> list[Column]:
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [doc_order.alias("turn"), F.xxhash64(text_of()).alias("text_hash")]


def _find_duplicate_runs(positions: DataFrame) -> DataFrame:
    """Return the runs to remove for each document that contains duplicates."""
    shared_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    matched = join_summary(positions, shared_fingerprints, ["fingerprint"]).select(
        *_DOCUMENT_KEY, "around", F.inline("windows")
    )
    candidates = matched.select(
        F.substring(
            "around", F.col("skip") * _HASH_BYTES + 1, F.col("take") * _HASH_BYTES
        ).alias("lines"),
        F.struct(*_DOCUMENT_KEY, "first_line", "last_line").alias("place"),
    )
    position_bounds = candidates.groupBy("lines").agg(
        F.min("place").alias("earliest"), F.max("place").alias("latest")
    )
    repeated = position_bounds.where("earliest < latest").drop("latest")
    duplicates = (
        join_summary(candidates, repeated, ["lines"])
        .where("place > earliest")
        .select("place.*")
    )
    windows = F.sort_array(F.collect_set(F.struct("first_line", "last_line")))
    return duplicates.groupBy(*_DOCUMENT_KEY).agg(
        bind_once(windows, _merge_windows).alias("runs")
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into runs. Windows must be sorted, with none strictly inside another."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right.first_line > left.last_line + 1, F.lit(True))

    first_windows = F.filter(
        windows, lambda window, index: has_gap(F.get(windows, index - 1), window)
    )
    last_windows = F.filter(
        windows, lambda window, index: has_gap(window, F.get(windows, index + 1))
    )
    return F.zip_with(
        first_windows,
        last_windows,
        lambda a, b: F.struct(
            a.first_line.alias("first_line"), b.last_line.alias("last_line")
        ),
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(runs, lambda run: run.last_line + 1), 1)
        ends = F.array_append(runs.first_line, F.size(lines) + 1)
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start, end - start)
            )
        )

    return F.array_join(bind_once(F.split(text, "\n"), get_remaining_lines), "\n")
