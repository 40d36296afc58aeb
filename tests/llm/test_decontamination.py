"""Test the suffix automaton against a brute-force sliding-window lookup, using synthetic benchmark items."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import row_counts
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    lower,
    edge_case_rows,
    prose,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.made_up import make_dataframe
from tidebook.llm import queries
from tidebook.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from tidebook.llm.suffix_automaton import SuffixAutomaton
from tidebook.llm.window_filter import MAX_PAGES, WindowFilter, hash_windows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def make_window_matcher(items, limits):
    ids_by_window = defaultdict(set)
    for item_id, words in items:
        width = limits.window(len(words))
        for start in range(len(words) - width + 1):
            ids_by_window[tuple(words[start : start + width])].add(item_id)
    widths = set(map(len, ids_by_window))

    def find_matches(words):
        spans = (
            (start, start + width)
            for width in widths
            for start in range(len(words) - width + 1)
        )
        matches = [
            (start, end)
            for start, end in spans
            if tuple(words[start:end]) in ids_by_window
        ]
        return set(matches), {
            item_id
            for start, end in matches
            for item_id in ids_by_window[tuple(words[start:end])]
        }

    return find_matches


def brute_force_contamination(rows, items, limits=MatchThresholds()):
    find_matches = make_window_matcher(
        [
            ("" if item_id is None else str(item_id), split_normalized_words(text))
            for item_id, text in items
        ],
        limits,
    )
    for doc_id, text in rows:
        spans, item_ids = find_matches(split_normalized_words(text))
        yield doc_id, len(split_normalized_words(text)), len(
            {n for span in spans for n in range(*span)}
        ), tuple(sorted(item_ids))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("abc", max_size=12), max_size=6),
    st.text("abcd"),
    st.integers(1, 6),
    st.floats(0.3, 1),
)
def test_automaton_finds_all_matching_windows_and_item_ids(
    items, text, n_words, coverage
):
    keyed_items = [(str(index), item) for index, item in enumerate(items)]
    limits = MatchThresholds(n_words, coverage)
    spans, item_ids = SuffixAutomaton(
        [(item_id, item, limits.window(len(item))) for item_id, item in keyed_items]
    ).search(text)
    assert (set(spans), item_ids) == make_window_matcher(keyed_items, limits)(text)


@pytest.mark.parametrize("shard_bytes", [10**6, 300], ids=["one_shard", "several"])
def test_edge_case_contamination_matches_brute_force(spark, shard_bytes):
    long_item, other_item = prose(1, 30), prose(2, 30)
    items = [
        (2, long_item),
        (10, long_item),
        (10, other_item),
        (3, "Ünder_score 7"),
        (None, prose(3, 12)),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        long_item.upper(),
        prose(1, 9),
        prose(1, 10),
        f"{other_item}, {long_item}",
        "Ünder, SCORE-7",
        "ünder score 7",
    ]
    items.append((6, book := prose(6, 1500)))
    texts += [
        " ".join(book.split()[start : start + 10])
        for start in (*range(985, 1005), 1490, 1491)
    ]
    rows = [*enumerate(texts), (None, prose(3, 11)), *edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "lang", "n_hit"
    )
    actual = find_contamination(
        docs, make_dataframe(spark, BENCHMARK_SCHEMA, items), shard_bytes=shard_bytes
    ).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in actual
    ) == Counter(brute_force_contamination(rows, items))
    assert preserves_conflicting_columns(actual)


def test_per_shard_passes_process_only_matching_documents(spark, corpus):
    docs, benchmark = (
        queries.table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    unsharded = find_contamination(docs, benchmark)
    sharded = find_contamination(docs, benchmark, shard_bytes=5000)
    assert sharded.dtypes == unsharded.dtypes
    assert sorted(sharded.collect()) == sorted(unsharded.collect())
    last_pass = spark.read.parquet(*set(sharded.inputFiles()) - set(docs.inputFiles()))
    assert row_counts(last_pass.select("doc_id")) == row_counts(
        unsharded.where("n_hit > 0").select("doc_id")
    )


@pytest.mark.parametrize("most_pages", [MAX_PAGES, 1], ids=["roomy", "overfull"])
def test_window_filter_has_no_false_negatives_even_when_saturated(spark, most_pages):
    book = prose(1, 200_000)
    windows = [
        (10, window_hash) for window_hash in hash_windows(book.encode(), [10]).tolist()
    ]
    window_filter = WindowFilter.of(
        make_dataframe(spark, "width int, hash bigint", windows), most_pages
    )
    words = book.split()
    assert len(window_filter.pages) <= most_pages
    assert all(
        window_filter.may_match(" ".join(words[start : start + 10]).encode())
        for start in range(0, 199_991, 70)
    )
    assert not any(
        window_filter.may_match(" ".join(words[:length]).encode())
        for length in (0, 1, 9)
    )
    assert any(
        window_filter.may_match(prose(seed, 500).encode()) for seed in range(2, 100)
    ) == (most_pages == 1)


@pytest.mark.parametrize("shard_bytes", [10**6, 50], ids=["one_shard", "several"])
def test_removes_matches_and_drops_heavily_contaminated_documents(spark, shard_bytes):
    item = prose(1, 20)
    prefix = prose(2, 30)
    suffix = prose(3, 30)
    split_item = prose(4, 12).split()
    rows = [
        (1, f"🐟 {prefix}. {item.title()}?\n{suffix}"),
        (2, prefix),
        (3, f"{item} and little else"),
        (4, " ".join([prefix, *split_item[:6], item, *split_item[6:], suffix])),
        (5, None),
    ]
    benchmark = make_dataframe(
        spark, BENCHMARK_SCHEMA, [(1, item), (2, " ".join(split_item))]
    )
    actual = decontaminate(
        with_conflicting_columns(documents(spark, rows)),
        benchmark,
        shard_bytes=shard_bytes,
    ).collect()
    clean_text = f"🐟 {prefix}. \n{suffix}"
    assert {(row.doc_id, row.text, row.n_chars) for row in actual} == {
        (1, clean_text, len(clean_text)),
        (2, prefix, len(prefix)),
        (5, None, None),
    }
    assert preserves_conflicting_columns(actual)


def test_snapshot_contamination_matches_brute_force(spark, corpus):
    rows = read_snapshot_rows(corpus, "documents", "doc_id", "text")
    items = read_snapshot_rows(corpus, "benchmark", "item_id", "text")
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(rows, items)
    }
    actual = queries.benchmark_overlap(spark, corpus).collect()
    assert {row[:6] for row in actual} == expected
    contaminated = [row for row in actual if row.contaminated]
    assert contaminated and all(
        len(split_normalized_words(row.clean_text)) == row.n_words - row.n_hit
        for row in contaminated
    )


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        decontaminate(
            documents(spark, []), make_dataframe(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), make_dataframe(spark, BENCHMARK_SCHEMA, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
