"""Detect and remove benchmark contamination in training documents.

Each task streams its documents through a suffix automaton built from the benchmark items, so the corpus is never
shuffled and a frequently leaked passage costs no more than any other text. Items are sent to the tasks in size-bounded
shards. With multiple shards, a Bloom filter first rules out documents with no matching n-gram, and only the remaining
candidates are scanned once per shard. The result is the same, and the corpus is read at most twice.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.frames import (
    to_utf8_bytes,
    make_row_udf,
    expand_struct,
    unpack_docs_with_text,
)
from tidebook.llm.packets import batched
from tidebook.llm.suffix_automaton import Item, SuffixAutomaton
from tidebook.llm.window_filter import WindowFilter, hash_windows
from tidebook.sources.folders import IterativeMaterializer, materialize, workspace

# The automaton for a shard of this size uses about 150 MB per task.
SHARD_BYTES = 1_000_000
_WINDOWS_PER_CHUNK = 1000

# Words consist of ASCII alphanumerics and any non-ASCII characters. The table applies the same rule to bytes.
_WORD_AND_PUNCTUATION = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+[!-/:-@\[-`{-~]*")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_RANGES_TYPE = "array<struct<start: int, end: int>>"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hit_words {_RANGES_TYPE}, clean_text string"


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum match size: either `words` words, or the fraction `coverage` of the benchmark item's words."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_length: int) -> int:
        """Return the minimum match length for an item of `item_length` words."""
        return max(1, min(self.words, math.ceil(self.coverage * item_length)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each row with its overlap with the benchmark (`item_id`, `text`), ignoring ASCII case and punctuation.

    Adds `n_words`, `n_hit` (matched word count), `item_ids` (sorted, as strings), `hit_words` (zero-based,
    end-exclusive word ranges) and `clean_text` (the text with matches removed; null if nothing matched).

    Rows are processed independently, so duplicate rows and null ids are safe. Null text has zero words. An item
    with no words never matches, item ids are deduplicated, and a null item id is reported as "".
    """
    shards = _iter_shards(benchmark, limits, shard_bytes)
    first_shards = list(islice(shards, 2))
    if len(first_shards) == 1:
        return _scan_documents(docs, first_shards)
    prefiltered_df = docs.select(
        F.struct("*").alias("doc"),
        _build_prefilter(benchmark, limits)(to_utf8_bytes()).alias("screen"),
    )
    null_text = F.lit(None).cast("string").alias("clean_text")
    empty_findings = F.struct(
        "screen.n_words",
        F.lit(0).cast("long").alias("n_hit"),
        *_empty_hit_columns(),
        null_text,
    )
    clean_df = expand_struct(
        prefiltered_df.where("NOT screen.suspect"), empty_findings, keep="doc.*"
    )
    return clean_df.union(
        _scan_documents(
            prefiltered_df.where("screen.suspect").select("doc.*"),
            chain(first_shards, shards),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    max_hit_ratio: float = 0.5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove all benchmark matches from the documents, preserving their columns. Clean documents are unchanged.

    A document is dropped if the fraction of matched words exceeds `max_hit_ratio`, or if removing a match
    joins the surrounding text into a new one.
    """
    find_matches = partial(
        find_contamination, benchmark=benchmark, limits=limits, shard_bytes=shard_bytes
    )
    findings_df = find_matches(docs.select(F.struct("*").alias("doc"), "text"))
    redacted_df = findings_df.where(
        (F.col("n_hit") > 0) & (F.col("n_hit") <= max_hit_ratio * F.col("n_words"))
    )
    # Materialize only the few redacted documents. Recomputing the rest avoids writing a copy of the corpus.
    rescanned_df = find_matches(
        materialize(redacted_df.select("doc", F.col("clean_text").alias("text")))
    )
    clean_df = findings_df.where("n_hit = 0").select("doc.*")
    return clean_df.union(
        unpack_docs_with_text(rescanned_df.where("n_hit = 0"), "doc", F.col("text"))
    )


def _iter_shards(
    benchmark: DataFrame, limits: MatchThresholds, shard_bytes: int
) -> Iterator[list[Item]]:
    """Yield at least one shard, fetching one partition at a time and splitting long items into overlapping chunks."""

    def split_item(item_id: str, text: bytes) -> Iterator[Item]:
        words = _split_words(text)
        window_size = limits.window(len(words))
        for start in range(0, len(words) - window_size + 1, _WINDOWS_PER_CHUNK):
            yield item_id, words[
                start : start + _WINDOWS_PER_CHUNK + window_size - 1
            ], window_size

    rows = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), to_utf8_bytes()
    ).toLocalIterator()
    items = (chunk for row in rows for chunk in split_item(*row))
    shards = batched(
        items, lambda item: len(item[0]) + len(b" ".join(item[1])), shard_bytes
    )
    yield next(shards, [])
    yield from shards


def _build_prefilter(
    benchmark: DataFrame, limits: MatchThresholds
) -> Callable[[Column], Column]:
    """Build a Bloom filter UDF that returns a text's `n_words` and a `suspect` flag with no false negatives."""

    def hash_item_windows(item_text: bytes) -> tuple:
        window_size = limits.window(len(_split_words(item_text)))
        return window_size, hash_windows(
            item_text.translate(_NORMALIZATION_TABLE), [window_size]
        )

    hash_udf = make_row_udf(lambda: hash_item_windows, "width int, hashes array<long>")
    items_df = benchmark.select(hash_udf(to_utf8_bytes()).alias("item"))
    with workspace() as store:
        bloom_filter = WindowFilter.of(
            store(
                items_df.select(
                    "item.width", F.explode("item.hashes").alias("hash")
                ).distinct()
            )
        )

    def prefilter(text: bytes) -> tuple[int, bool]:
        normalized = text.translate(_NORMALIZATION_TABLE)
        return len(normalized.split()), bloom_filter.may_match(normalized)

    return make_row_udf(lambda: prefilter, "n_words long, suspect boolean")


def _empty_hit_columns() -> list[Column]:
    return [
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast(_RANGES_TYPE).alias("hit_words"),
    ]


def _scan_documents(docs: DataFrame, shards: Iterable[list[Item]]) -> DataFrame:
    """Scan the documents with each shard's suffix automaton in turn, accumulating the findings."""
    materializer = IterativeMaterializer()
    findings_df = docs
    previous_hit_cols = _empty_hit_columns()
    for shard_index, shard in enumerate(shards):
        if shard_index:
            findings_df = materializer.store(findings_df)
            previous_hit_cols = ["item_ids", "hit_words"]
        findings_df = expand_struct(
            findings_df,
            _make_scan_udf(shard)(
                F.struct(to_utf8_bytes().alias("text"), *previous_hit_cols)
            ),
        )
    return findings_df


def _make_scan_udf(shard: list[Item]) -> Callable[[Column], Column]:
    def make_scanner() -> Callable[[dict], tuple]:
        automaton = SuffixAutomaton(shard)

        def scan(doc: dict) -> tuple:
            words = _split_words(doc["text"])
            ranges, item_ids = automaton.search(words)
            hits = _merge_ranges(
                [*ranges, *((hit["start"], hit["end"]) for hit in doc["hit_words"])]
            )
            n_hit = sum(end - start for start, end in hits)
            clean_text = (
                _remove_word_ranges(doc["text"].decode(errors="replace"), hits)
                if hits
                else None
            )
            return (
                len(words),
                n_hit,
                sorted(item_ids.union(doc["item_ids"])),
                hits,
                clean_text,
            )

        return scan

    return make_row_udf(make_scanner, _FINDINGS_SCHEMA)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_word_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """Remove the given word ranges, including each range's trailing punctuation."""
    word_spans = [match.span() for match in _WORD_AND_PUNCTUATION.finditer(text)]
    boundaries = [
        0,
        *(
            offset
            for start, end in ranges
            for offset in (word_spans[start][0], word_spans[end - 1][1])
        ),
        len(text),
    ]
    return "".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
