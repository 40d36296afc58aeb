"""Test the source mixing schedule against a slot-by-slot earliest-deadline-first simulation."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest

from tests.compare import row_counts
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.settings import scoped_settings
from tidebook.llm import queries
from tidebook.llm.mixing import MixtureConfig, mix_sources


def earliest_deadline_first(shares, n_slots):
    block_counts = Counter()
    for slot in range(n_slots):
        windows = (
            (math.ceil((block_counts[s] + 1) / w), s, math.floor(block_counts[s] / w))
            for s, w in shares.items()
        )
        deadline, source, release = min(
            window for window in windows if window[2] <= slot
        )
        yield slot, source, block_counts[source], release, deadline
        block_counts[source] += 1


@pytest.mark.parametrize(
    "weights", [{"a": 5, "b": 3, "c": 2}, {"a": 33, "b": 1, "c": 1, "d": 1}]
)
def test_stream_matches_pfair_schedule_with_lag_under_one_block(spark, weights):
    rows = [(n, "text", None, "aaaabbcd"[n % 8]) for n in range(400)]
    config = MixtureConfig(
        weights, period=180, block_size=1, by_documents=True, slots=500
    )
    stream = (
        mix_sources(documents(spark, rows), config)
        .where("in_mix")
        .orderBy("slot")
        .collect()
    )
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    expected = list(earliest_deadline_first(shares, 500))
    assert [
        (row.slot, row.source, row.block, row.release, row.deadline) for row in stream
    ] == expected

    block_counts = Counter()
    for n_slots, row in enumerate(stream, 1):
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - share * n_slots) < 1
            for source, share in shares.items()
        )
    assert len({(row.doc_id, row.epoch) for row in stream}) == 500


def test_character_shares_match_weights_and_all_rows_are_scheduled(spark):
    rows = [
        (n, prose(n, 5 + n % 20), None, "hot" if n % 10 else "small")
        for n in range(3000)
    ]
    rows += [row for row in edge_case_rows() if len(row[1] or "") < 1000] * 4
    docs = with_conflicting_columns(documents(spark, rows))
    scheduled_rows = mix_sources(
        docs, MixtureConfig(block_size=200, most_epochs=9)
    ).collect()
    assert Counter(
        (row.doc_id, row.text) for row in scheduled_rows if row.epoch == 0
    ) == Counter(row[:2] for row in rows)
    assert preserves_conflicting_columns(scheduled_rows)

    source_sizes = Counter()
    mixed_sizes = Counter()
    spans = defaultdict(list)
    for row in scheduled_rows:
        size = len(row.text or " ")
        source_sizes[row.source] += size * (row.epoch == 0)
        mixed_sizes[row.source] += size * row.in_mix
        spans[row.source].append((200 * row.block + row.block_offset, size))
        assert row.release <= row.slot < row.deadline
    for source, size in source_sizes.items():
        target_share = size**0.5 / sum(
            source_size**0.5 for source_size in source_sizes.values()
        )
        assert mixed_sizes[source] / mixed_sizes.total() == pytest.approx(
            target_share, abs=0.002
        )
        assert all(
            start + length == next_start
            for (start, length), (next_start, _) in pairwise(sorted(spans[source]))
        )


def test_handles_unweighted_missing_and_exhausted_sources(spark):
    rows = [
        (n, "x" * 100_000, None, source)
        for n, source in enumerate(["tiny", "other", *[None] * 20])
    ]
    config = MixtureConfig(
        {"tiny": 1, None: 1, "absent": 5},
        block_size=1,
        by_documents=True,
        slots=20,
        most_epochs=3,
    )
    assert row_counts(
        mix_sources(documents(spark, rows), config).select("source", "weight", "in_mix")
    ) == {
        ("tiny", 0.5, True): 3,
        (None, 0.5, True): 10,
        (None, 0.5, False): 10,
        ("other", 0, False): 1,
    }


@pytest.mark.parametrize("counts", [(9800, 100, 100), (3330, 3330, 3330, 10)])
def test_small_sources_repeat_until_the_stream_ends(spark, counts):
    sources = [str(source) for source, count in enumerate(counts) for _ in range(count)]
    docs = documents(
        spark, [(n, "x" * 1024, None, source) for n, source in enumerate(sources)]
    )
    stream = mix_sources(docs, keep=["source"]).where("in_mix")
    blocks = (
        stream.groupBy("slot", "source", "weight").count().orderBy("slot").collect()
    )
    total_slots = sum(math.ceil(count / 16) for count in counts)
    assert [(row.slot, row["count"]) for row in blocks] == [
        (slot, 16) for slot in range(total_slots)
    ]

    block_counts = Counter()
    weights = {row.source: row.weight for row in blocks}
    assert len(weights) == len(counts)
    for n_slots, row in enumerate(blocks, 1):
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - weight * n_slots) < 1
            for source, weight in weights.items()
        )


def test_hot_source_among_many_small_sources_gets_unrounded_weight(spark):
    rows = [
        (n, "text", None, f"site {n}" if n < 10_000 else "hot") for n in range(15_000)
    ]
    scheduled_df = mix_sources(
        documents(spark, rows),
        MixtureConfig(block_size=1, by_documents=True),
        keep=["source"],
    )
    stream = scheduled_df.where("in_mix").orderBy("slot").collect()
    assert [row.slot for row in stream] == list(range(15_000))

    block_counts = Counter()
    total_weight = 10_000 + math.sqrt(5000)
    assert (
        abs(
            sum(row.source == "hot" for row in stream)
            - 15_000 * math.sqrt(5000) / total_weight
        )
        < 1
    )
    for row in stream:
        target_share = (math.sqrt(5000) if row.source == "hot" else 1) / total_weight
        assert math.isclose(row.weight, target_share, rel_tol=1e-12)
        assert (
            target_share * row.slot - 1
            < block_counts[row.source]
            < target_share * (row.slot + 1)
        )
        block_counts[row.source] += 1


def test_thousands_of_equal_sources_are_scheduled_round_robin(spark):
    rows = [(n, "text", None, f"site {n % 9000:04d}") for n in range(18_000)]
    stream = mix_sources(
        documents(spark, rows),
        MixtureConfig(block_size=1, by_documents=True),
        keep=["source"],
    )
    assert dict(stream.select("slot", "source").collect()) == {
        n: source for n, _, _, source in rows
    }


def test_high_cardinality_sources_fill_every_slot_once(spark):
    hosts = spark.range(300_000).selectExpr(
        "id AS doc_id", "'text' AS text", "format_string('%06d', id) AS source"
    )
    stream = mix_sources(
        hosts, MixtureConfig(block_size=1, by_documents=True), keep=["doc_id"]
    )
    assert stream.selectExpr("count(*)", "count_if(slot = doc_id)").first() == (
        300_000,
        300_000,
    )


def test_schedule_is_independent_of_partitioning(spark, corpus):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        three_partition_result = row_counts(queries.source_schedule(spark, corpus))
    assert row_counts(queries.source_schedule(spark, corpus)) == three_partition_result


def test_text_column_is_shuffled_only_once(spark, capsys):
    docs = documents(spark, [(n, prose(n, 20), None, "aaab"[n % 4]) for n in range(40)])
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mix_sources(docs, MixtureConfig(block_size=200)).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("doc#" in columns or "text#" in columns for columns in exchanges) == 1


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [])).collect() == []
