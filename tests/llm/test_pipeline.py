"""Test that each corpus pipeline stage removes the bad data injected for it. The bad data and benchmark are synthetic."""

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.made_up import make_dataframe
from tidebook.sources.folders import materialize

ITEM, PASSAGE = prose(1000, 20), prose(1001, 60)


def write_tables(spark, folder, rows) -> str:
    with_conflicting_columns(documents(spark, rows)).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_dataframe(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {n: prose(n, 200) for n in range(30)} | {30: f"{prose(30, 150)}\n{PASSAGE}"}
    injected = {
        40: " | ".join(prose(40, 200).split()),
        41: f"{PASSAGE}\n{prose(41, 150)}",
        42: clean[2],
        43: f"{clean[3]} postscript",
        44: f"{prose(44, 180)} {ITEM}",
    }
    rows = [
        (n, text, "made up", "hot" if n % 4 else None)
        for n, text in (clean | injected).items()
    ] + edge_case_rows()
    folder = write_tables(spark, tmp_path, rows)
    docs, expected_texts = (
        spark.read.parquet(f"{folder}/documents.parquet"),
        clean | injected,
    )
    expected_changes = [
        {40: None},
        {41: prose(41, 150), 42: None},
        {43: None},
        {44: f"{prose(44, 180)} "},
    ]
    for (_, stage), change in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, folder))
        expected_texts, output_rows = {
            n: text for n, text in (expected_texts | change).items() if text
        }, docs.collect()
        assert {
            row.doc_id: row.text
            for row in output_rows
            if row.doc_id in clean | injected
        } == expected_texts
        assert all(row.n_chars == len(row.text) for row in output_rows)
        assert docs.dtypes == input_dtypes and preserves_conflicting_columns(
            output_rows
        )

    stream = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert stream and {row.text for row in stream} <= {row.text for row in output_rows}
    assert [row.slot for row in stream] == sorted(row.slot for row in stream)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
