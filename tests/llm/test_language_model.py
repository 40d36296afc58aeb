"""Test the sharded backoff automaton against the smoothing formula applied to in-memory n-gram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    lower,
    edge_case_rows,
    prose,
    read_snapshot_rows,
    with_conflicting_columns,
    split_words,
)
from tidebook.llm import queries
from tidebook.llm.backoff_automaton import Smoothing
from tidebook.llm.language_model import score_documents

BEGIN, END = " begin", " end"


def brute_force_scores(rows, is_held_out, order, smoothing=Smoothing()):
    tokenized = [
        (doc_id, (BEGIN, *split_words(lower(text)), END)) for doc_id, text in rows
    ]
    counts = Counter(
        tokens[start : start + n]
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for n in range(1, order + 1)
        for start in range(len(tokens) - n + 1)
    )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (BEGIN,)
    ]
    total_tokens = sum(unigram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (total_tokens + len(unigram_counts) + 1)
        backoff_mass = (
            smoothing.strength * max(counts[ngram[:-1]], 1) ** smoothing.growth
        )
        return (counts[ngram] + backoff_mass * probability(ngram[1:])) / (
            counts[ngram[:-1]] + backoff_mass
        )

    def score(tokens, n):
        return sum(
            math.log10(probability(tokens[max(end - n, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )

    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens) - 1,
            sum(counts[token,] > 0 for token in tokens[1:]),
            total_tokens,
        )
        + (score(tokens, 1), score(tokens, order))
        for doc_id, tokens in tokenized
    ]


def assert_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[:5]), row[5]))
        for rows in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:7] for row in actual], [row[5:7] for row in expected], rtol=1e-9
    )


@pytest.mark.parametrize(("order", "block_tokens"), [(1, 10**6), (3, 10**6), (4, 2000)])
def test_scores_match_brute_force_regardless_of_block_size(spark, order, block_tokens):
    rng = np.random.default_rng(1)
    rows = [
        (n, " ".join(rng.choice(["a", "B", "b", "c", "d", "e"], n % 90)))
        for n in range(200)
    ] + edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    actual = score_documents(
        docs, F.pmod("doc_id", F.lit(3)) == 0, order, block_tokens=block_tokens
    ).collect()
    assert_scores(
        actual,
        brute_force_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order
        ),
    )


def test_snapshot_scores_match_brute_force_and_beat_unigram_baseline_on_held_out_text(
    spark, corpus
):
    actual = queries.language_model_scores(spark, corpus).collect()
    rows = read_snapshot_rows(corpus, "documents", "doc_id", "text")
    assert_scores(
        actual,
        brute_force_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2, 3
        ),
    )
    assert np.median([row.score - row.base_score for row in actual if row.held_out]) > 0


def test_sequence_probabilities_sum_to_one(spark):
    training_rows = [(-1, "a")] * 3 + [(-1, "a a")] + [(-1, "")] * 400
    texts = [""] + [
        " ".join(f"{n:b}"[1:]).replace("0", "a").replace("1", "unknown")
        for n in range(2, 512)
    ]
    scores = score_documents(
        documents(spark, [*training_rows, *enumerate(texts)]), F.col("doc_id") >= 0
    )
    assert sum(
        10**row.score for row in scores.where("held_out").collect()
    ) == pytest.approx(1, abs=1e-6)


def test_word_order_affects_perplexity_but_not_unigram_score(spark):
    text = prose(1, 200)
    rows = [(0, text), (1, text), (2, " ".join(sorted(text.split())))]
    scores = {
        row.doc_id: row
        for row in score_documents(
            documents(spark, rows), F.col("doc_id") > 0
        ).collect()
    }
    assert scores[1].base_score == pytest.approx(scores[2].base_score)
    assert 10 * scores[1].perplexity < scores[2].perplexity


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b"), (2, None)]], ids=["no_rows", "no_training"]
)
def test_scores_are_zero_without_training_data(spark, rows):
    assert_scores(
        score_documents(documents(spark, rows), True).collect(),
        brute_force_scores(rows, lambda _: True, 3),
    )
