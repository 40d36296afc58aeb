"""Test the secret scanner against a Python regex reference. All keys and passwords here are fake test data."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.made_up import make_dataframe
from tidebook.llm import queries, randomness
from tidebook.llm.secret_scan import SECRET_KINDS, scan_secrets

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
NAME_PARTS = "get set user account balance request handler factory default config stream buffer index value".split()


def find_spans_by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))))


def get_flagged_strings(spark, strings):
    results = scan_secrets(
        documents(spark, enumerate(f"🐟 ({string})" for string in strings))
    ).collect()
    return {
        strings[row.doc_id]
        for row in results
        if ("random", 3, 3 + len(strings[row.doc_id])) in row.spans
    }


def test_pattern_spans_are_leftmost_matches_with_code_point_offsets(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        "AKIA",
        "0000000",
        "abcdef01",
        "XYZ",
        "🐟",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "token=secret= notarealvalue00",
        "f" * 15,
        "f" * 16,
        "🐟" + f"{'0' * 16} " * 5000,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = scan_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    spans = Counter(
        (row.doc_id, tuple(tuple(span) for span in row.spans if span.kind != "random"))
        for row in actual
    )
    assert spans == Counter(
        (doc_id, find_spans_by_regex(text)) for doc_id, text in rows
    )
    assert {span.kind for row in actual for span in row.spans} >= set(PATTERNS)


def test_detects_random_strings_among_identifiers_with_few_false_positives(spark):
    rng = random.Random(2)
    alphabets = [
        alphabet for encoding in randomness.ENCODINGS for alphabet in encoding.spellings
    ]
    keys = {
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (40, 48, 64, 90) * 8
    }
    identifiers = {
        "".join(map(str.title, rng.sample(NAME_PARTS, rng.randint(4, 9)))) + "2"
        for _ in range(1000)
    }
    non_random = {
        alphabets[-1],
        alphabets[0] * 3,
        "deadbeef00" * 4,
        "Aa1" * 12,
        "internationalisations",
        "1" * 40,
    }
    flagged = get_flagged_strings(spark, sorted(keys | identifiers | non_random))
    assert len(flagged & keys) >= 0.95 * len(keys)
    assert len(flagged - keys) <= 0.05 * len(flagged)
    assert flagged.isdisjoint(non_random)


def test_applies_benjamini_hochberg_threshold_per_length_class(spark):
    rng = random.Random(3)
    alphabet = randomness.ENCODINGS[3].spellings[0]
    short_strings = [
        "Aa1" + "".join(rng.choices(alphabet, k=17)) for _ in range(100)
    ] + ["Aa1" * 7] * 400
    long_string = "".join(rng.choices(alphabet, k=60))
    scored_df = make_dataframe(spark, "s string", zip(short_strings)).select(
        "s", randomness.run_randomness_tests(F.col("s"), 0.002).ordinary
    )
    ranked = sorted(scored_df.collect(), key=lambda row: row[1])
    cutoff_rank = max(
        rank
        for rank, row in enumerate(ranked, 1)
        if row[1] <= 0.05 * rank / len(ranked)
    )
    assert 0 < cutoff_rank < 90
    assert get_flagged_strings(spark, [*short_strings, long_string]) == {
        long_string,
        *(row.s for row in ranked[:cutoff_rank]),
    }


def test_detects_rare_keys_among_many_identifiers_in_same_family(spark):
    rng = random.Random(4)
    alphabet = randomness.ENCODINGS[3].spellings[0]
    keys = ["".join(rng.choices(alphabet, k=64)) for _ in range(5)]
    identifier = F.format_string("getUserSetUser" * 4 + "%08d", "id")
    identifiers_df = spark.range(len(keys), 300_000).select(
        F.col("id").alias("doc_id"), identifier.alias("text")
    )
    scanned_df = scan_secrets(
        identifiers_df.union(documents(spark, enumerate(keys)).select("doc_id", "text"))
    )
    assert dict(scanned_df.where("size(spans) > 0").collect()) == {
        n: [("random", 0, 64)] for n in range(len(keys))
    }


def test_randomness_p_values_match_standard_formulas(spark):
    digest = hashlib.sha256(b"made up").hexdigest()
    values = [int(digit, 16) for digit in digest]
    n = len(digest)
    upper_tail = lambda z: 1 - NormalDist().cdf(z)
    chi_squared = sum(
        (values.count(value) - n / 16) ** 2 / (n / 16) for value in range(16)
    )
    transitions = sum((a < 8) != (b < 8) for a, b in pairwise(values))
    correlation = (
        sum((a - 7.5) * (b - 7.5) for a, b in pairwise(values)) / (n - 1) / (255 / 12)
    )
    (actual,) = (
        spark.range(1)
        .select(randomness.run_randomness_tests(F.lit(digest), 0.002))
        .first()
    )
    assert actual.encoding == "hex"
    assert actual.chi_squared == pytest.approx(
        upper_tail((math.cbrt(chi_squared / 15) - 133 / 135) * math.sqrt(67.5)), 1e-4
    )
    assert actual.runs == pytest.approx(
        2 * upper_tail(abs(transitions - (n - 1) / 2) / math.sqrt((n - 1) / 4)), 1e-4
    )
    assert actual.serial == pytest.approx(
        2 * upper_tail(abs(correlation) * math.sqrt(n - 1)), 1e-4
    )


def test_snapshot_counts_and_digests_match_reference_and_clean_documents_have_no_spans(
    spark, corpus
):
    actual = {
        row.doc_id: row for row in queries.document_secrets(spark, corpus).collect()
    }
    for doc_id, text in read_snapshot_rows(corpus, "documents", "doc_id", "text"):
        spans, row = find_spans_by_regex(text), actual.pop(doc_id)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == serialised_spans
        )
        assert spans or not row.spans
    assert not actual


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
