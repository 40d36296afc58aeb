"""Test winnowing-based line deduplication against a brute-force reference that tracks every run of lines."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    prose,
    read_snapshot_rows,
    with_conflicting_columns,
    split_words,
)
from tidebook.llm import queries
from tidebook.llm.line_dedup import MinRunSize, dedup_lines, compute_fingerprints


def brute_force_line_dedup(rows, min_run_size=MinRunSize()):
    """Return the expected rows. Runs of up to twice the minimum line count cover any longer qualifying run."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        content_lines = [
            (index, line.strip(" \t\r\v\f"), len(split_words(line)))
            for index, line in enumerate(lines)
        ]
        content_lines, removed = [line for line in content_lines if line[2]], set()
        for start in range(len(content_lines)):
            for end in range(
                start + 1, min(start + 2 * min_run_size.lines, len(content_lines)) + 1
            ):
                indices, run, word_counts = zip(*content_lines[start:end], strict=True)
                if run in seen and (
                    len(run) >= min_run_size.lines
                    or sum(word_counts) >= min_run_size.words
                ):
                    removed.update(indices)
                seen.add(run)
        for index, line in enumerate(lines):
            if index - 1 in removed and not split_words(line):
                removed.add(index)
        deduped_text = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = doc_id, deduped_text, len(removed)
    return Counter(results[row] for row in rows)


def result_counts(rows):
    return Counter((row.doc_id, row.text, row.n_removed_lines) for row in rows)


@pytest.mark.parametrize(
    "least", [MinRunSize(), MinRunSize(lines=1), MinRunSize(lines=5, words=70)]
)
def test_line_dedup_matches_brute_force(spark, least):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "home",
        " home\r",
        "about",
        "contact",
        prose(1, 30),
        prose(2, 20),
        prose(3, 49),
        prose(4, 50),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(150)
    ] + edge_case_rows()
    actual = dedup_lines(
        with_conflicting_columns(documents(spark, rows)), least
    ).collect()
    assert result_counts(actual) == brute_force_line_dedup(rows, least)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in actual
    )
    assert preserves_conflicting_columns(actual)


def test_extends_match_to_full_run_and_keeps_first_occurrence(spark):
    run = "\n".join(f"line {number}" for number in range(9))
    rows = [
        (2, f"before\n{run}\nafter"),
        (1, f"{run}\nother"),
        (None, run),
        (3, "line 1\nline 2"),
        (4, "x\n" * 9),
    ]
    actual = {row.doc_id: row for row in dedup_lines(documents(spark, rows)).collect()}
    assert [actual[n].text for n in (1, 2, 3, 4, None)] == [
        rows[1][1],
        "before\nafter",
        rows[3][1],
        "x",
        "",
    ]
    assert (actual[2].n_lines, actual[2].removed_runs) == (11, [(2, 10)])


def test_snapshot_dedup_matches_brute_force(spark, corpus):
    expected = brute_force_line_dedup(
        read_snapshot_rows(corpus, "documents", "doc_id", "text"), MinRunSize(lines=1)
    )
    assert (
        result_counts(queries.deduplicated_lines(spark, corpus).collect()) == expected
    )


def test_frequent_single_line_footer_is_kept_once(spark, tmp_path):
    # The footer is synthetic test data.
    rows = [
        (n, prose(n, 20) + "\nThanks for reading." * (n % 3 == 0)) for n in range(90)
    ]
    docs = documents(spark, rows)
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    expected = {n: prose(n, 20) for n in range(1, 90)} | dict(rows[:1])
    for deduped_df in queries.deduplicated_lines(
        spark, folder
    ), corpus_pipeline.deduplicate_lines(spark, docs, folder):
        assert dict(deduped_df.select("doc_id", "text").collect()) == expected


def test_winnowing_density_is_about_two_over_window_size_plus_one():
    text = "\n".join(f"line {number}" for number in range(5000)).encode()
    assert len(compute_fingerprints(text, MinRunSize(lines=9))) == pytest.approx(
        1000, rel=0.1
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
