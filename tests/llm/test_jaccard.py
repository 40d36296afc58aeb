"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import row_counts
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    lower,
    edge_case_rows,
    prose,
    read_snapshot_rows,
    with_conflicting_columns,
    split_words,
)
from tidebook.llm import jaccard, queries, tiles
from tidebook.llm.jaccard import (
    BlockingConfig,
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)


def brute_force_jaccard_join(rows, similarity=SimilarityConfig()):
    rows, width = list(dict.fromkeys(rows)), similarity.words
    tokenized = [split_words(lower(text)) for _, text in rows]
    shingles = [
        {" ".join(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in tokenized
    ]
    components = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a].isdisjoint(shingles[b]) or 100 * len(
            shingles[a] & shingles[b]
        ) < similarity.percent * len(shingles[a] | shingles[b]):
            continue
        link_counts.update((a, b))
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return Counter(
        (rows[i][0], len(shingles[i]), min_ids[i], link_counts[i])
        for i in range(len(rows))
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Generate edit chains and clusters, templates, exact duplicates, a shared passage, and threshold boundary pairs."""
    rng, texts = random.Random(1), []
    for seed, (length, n_variants) in enumerate([(150, 60), (60, 15), (400, 10)]):
        variants = [prose(seed, length).split()]
        for edit_index in range(n_variants):
            words = rng.choice(variants)[:]
            words[rng.randrange(length)] = f"edit{edit_index}"
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [f"{prose(10, 80)} ticket{i}" for i in range(20)]
    texts += [
        prose(11, 44),
        *(f"{prose(11, 44)} {prose(100 + i, 8)}" for i in range(5)),
    ]
    texts += [f"{prose(12, 44)} {prose(110 + i, 8)}" for i in range(3)]
    texts += [
        prose(13, 50),
        prose(13, 50).upper(),
        prose(13, 50).replace(" ", "\n\t"),
    ] * 20
    texts += [f"{prose(200 + i, i)} {prose(14, 60)}" for i in range(40)]
    texts += [
        prose(15, 104),
        prose(15, 84),
        prose(16, 104),
        prose(16, 83),
        "a b",
        "A  b",
        "a b c",
        "b a",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (None, prose(13, 50)),
        (9007, prose(13, 50)),
    ]


@pytest.mark.parametrize(
    ("similarity", "blocking"),
    [
        (SimilarityConfig(), BlockingConfig()),
        (SimilarityConfig(), BlockingConfig(rows=8, entries=400, shard_entries=200)),
        (SimilarityConfig(words=2, percent=50), BlockingConfig(rows=30)),
    ],
    ids=["defaults", "tiny_blocks_and_common_shingles", "looser"],
)
def test_components_and_link_counts_match_brute_force(spark, similarity, blocking):
    rows = [
        row
        for row in make_near_duplicate_rows()
        if blocking == BlockingConfig() or row[0] != 9009
    ]
    actual = jaccard_join(
        with_conflicting_columns(documents(spark, rows)), similarity, blocking
    )
    assert row_counts(actual) == brute_force_jaccard_join(rows, similarity)


def make_edited_copies(
    n_copies: int, n_words: int, max_edits: int, seed: int = 0
) -> list[str]:
    """Return a base text followed by `n_copies` copies, each with up to `max_edits` words replaced."""
    rng = random.Random(seed)
    texts = [prose(seed, n_words)]
    for copy_index in range(n_copies):
        words = texts[0].split()
        for position in rng.sample(range(n_words), rng.randint(1, max_edits)):
            words[position] = f"edit{copy_index}"
        texts.append(" ".join(words))
    return texts


def test_copies_inside_and_outside_cliques_match_brute_force(spark):
    texts = make_edited_copies(150, 200, 7) + make_edited_copies(60, 120, 3, seed=1)
    rows = list(enumerate(texts[::-1] + texts[::9]))
    docs = documents(spark, rows)
    blocking = BlockingConfig(rows=16)
    expected = brute_force_jaccard_join(rows)
    assert row_counts(jaccard_join(docs, blocking=blocking)) == expected
    component_ids = sorted({component for _, _, component, _ in expected})
    assert (
        sorted(
            row.doc_id
            for row in drop_near_duplicates(docs, blocking=blocking).collect()
        )
        == component_ids
    )
    assert len(component_ids) > 2


@pytest.fixture
def tile_counts(monkeypatch) -> list[int]:
    """Record the number of tiles (block pairs) that each join multiplies."""
    counts, find_block_pairs = [], jaccard._meetings

    def spy(*args):
        block_pairs = find_block_pairs(*args)
        counts.append(block_pairs.count())
        return block_pairs

    monkeypatch.setattr(jaccard, "_meetings", spy)
    return counts


def test_counts_links_in_large_tight_cluster_without_tiles(spark, tile_counts):
    actual = jaccard_join(documents(spark, enumerate(make_edited_copies(3000, 300, 3))))
    assert row_counts(actual) == Counter(
        (doc_id, 296, 0, 3000) for doc_id in range(3001)
    )
    assert tile_counts == [0]


def test_deduplicates_large_loose_cluster_without_tiles(spark, tile_counts):
    deduped_df = drop_near_duplicates(
        documents(spark, enumerate(make_edited_copies(3000, 300, 6)))
    )
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert tile_counts == [0]


@pytest.mark.parametrize("block", [0, 1])
def test_tile_with_one_empty_block_has_no_links(block):
    row = {
        "size": 5,
        "copies": 1,
        "block": block,
        "low": 0,
        "high": 1,
        "columns": [7],
        "weights": [5],
    }
    assert not tiles.find_tile_links(
        pa.Table.from_pylist([row | {"key": key} for key in (1, 2)]), 80
    ).num_rows


def test_snapshot_components_match_brute_force(spark, corpus):
    assert row_counts(
        queries.near_copy_groups(spark, corpus)
    ) == brute_force_jaccard_join(
        read_snapshot_rows(corpus, "documents", "doc_id", "text")
    )


def test_keeps_one_row_per_component(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (None, text),
        (5, other_text),
        (5, other_text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    deduped_rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter([3, 5, 8, 9, None])
    assert preserves_conflicting_columns(deduped_rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no_rows", "no_words"]
)
def test_table_without_shingles_has_no_links(spark, rows):
    assert row_counts(jaccard_join(documents(spark, rows))) == brute_force_jaccard_join(
        rows
    )


@pytest.mark.parametrize("high", [0, 1], ids=["one_block", "two_blocks"])
def test_tile_sums_overlap_across_sparse_and_dense_columns(high):
    rng = np.random.default_rng(2)
    matrix = rng.random((300, 3000)) < np.repeat([0.7, 0.01], [10, 2990])
    weights = rng.integers(1, 9, 3000)
    blocks = rng.integers(0, high + 1, 300)
    sizes = matrix @ weights
    overlap = (matrix * weights.astype(float)) @ matrix.T
    adjacency = 100 * overlap >= 14 * (np.add.outer(sizes, sizes) - overlap)
    adjacency &= (
        np.not_equal.outer(blocks, blocks) if high else ~np.eye(300, dtype=bool)
    )

    columns = {
        "columns": [np.flatnonzero(row) for row in matrix],
        "weights": [weights[row] for row in matrix],
    }
    metadata = {
        "key": range(300),
        "size": sizes,
        "copies": [2] * 300,
        "block": blocks,
        "low": [0] * 300,
    }
    actual = tiles.find_tile_links(
        pa.table(columns | metadata | {"high": [high] * 300}), 14
    ).to_pylist()
    assert {row["key"]: row["partners"] for row in actual} == {
        k: 2 * n for k, n in enumerate(adjacency.sum(axis=1)) if n
    }
    roots = {row["key"]: row["root"] for row in actual}
    members_by_root = defaultdict(list)
    for key, root in roots.items():
        members_by_root[root].append(key)
    assert actual and all(roots[a] == roots[b] for a, b in np.argwhere(adjacency))
    assert all(root == min(keys) for root, keys in members_by_root.items())
