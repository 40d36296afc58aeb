"""Streaming jobs match the reference results regardless of arrival order, batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, row_counts, run_reference_sql
from tests.made_up import (
    HEADER,
    make_arrow_table,
    make_figure_csv,
    figures,
    make_revision,
    write_files,
)
from tidebook import schema
from tidebook.sources.snapshot import Snapshot
from tidebook.streaming import queries
from tidebook.streaming.figures import ExportTotalsJob, LatestFiguresJob
from tidebook.streaming.files import ValueFileIngestJob
from tidebook.streaming.job import LoadedValuesJob
from tidebook.streaming.monitoring import (
    RevisionAlertsJob,
    UnitPricesJob,
    WeeklyRevisionsJob,
)

REVISION_JOBS = {
    "stream_latest_figures": LatestFiguresJob,
    "stream_export_totals": ExportTotalsJob,
    "stream_weekly_revisions": WeeklyRevisionsJob,
    "stream_unit_prices": UnitPricesJob,
    "stream_revision_alerts": RevisionAlertsJob,
}


@pytest.fixture
def source(tmp_path) -> Path:
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


@pytest.fixture
def state(tmp_path) -> Path:
    return tmp_path / "state"


def delete_last_commit(state_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = state_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", REVISION_JOBS)
def test_job_handles_out_of_order_and_duplicate_revisions_across_crash(
    spark, awkward, source, state, name
):
    job_class = REVISION_JOBS[name]
    extra_args = (
        [Snapshot(spark, awkward).table("raw_trade_value")]
        if issubclass(job_class, LoadedValuesJob)
        else []
    )
    revisions = pq.read_table(f"{awkward}/trade_revisions.parquet")
    arrival_order = random.Random(5).sample(
        range(revisions.num_rows), revisions.num_rows
    )
    one_third = len(arrival_order) // 3

    pq.write_table(
        revisions.take(arrival_order[: 2 * one_third]), source / "first.parquet"
    )
    job_class(spark, str(source), str(state), *extra_args).catch_up()
    delete_last_commit(state)
    pq.write_table(revisions.take(arrival_order[one_third:]), source / "second.parquet")
    assert_same_rows(
        job_class(spark, str(source), str(state), *extra_args).catch_up(),
        run_reference_sql(awkward, name),
    )


def test_deleting_last_record_removes_total_and_late_stale_revision_is_ignored(
    spark, source, state
):
    job = ExportTotalsJob(
        spark,
        str(source),
        str(state),
        figures(spark, "E 001 F1 2020 A 1", "E 002 F1 - A 2"),
    )
    assert set(row_counts(job.catch_up())) == {
        ("001", 2020, 1, 1000),
        ("002", None, 1, 2000),
    }
    for revision in (
        make_revision(1, "value", "E 001 F1 2020", 2),
        make_revision(2, "value", "E 001 F1 2020 A 9", 1, 9000),
    ):
        pq.write_table(
            make_arrow_table(schema.REVISIONS, [revision]),
            source / f"{revision[0]}.parquet",
        )
        assert set(row_counts(job.catch_up())) == {("002", None, 1, 2000)}


def test_unit_prices_join_revisions_within_one_hour_inclusive(spark, source, state):
    issued_hour_by_id = {10: 8.999, 11: 9, 12: 10, 13: 11, 14: 11.001}
    revisions = [
        make_revision(revision_id, "quantity", "E 001 F1 2020 A 2", issued)
        for revision_id, issued in issued_hour_by_id.items()
    ]
    revisions.append(make_revision(1, "value", "E 001 F1 _2020 A 1", issued=10))
    pq.write_table(
        make_arrow_table(schema.REVISIONS, revisions), source / "all.parquet"
    )
    prices_df = UnitPricesJob(spark, str(source), str(state)).catch_up()
    assert row_counts(
        prices_df.select("quantity_revision_id", "unit_price_usd_per_tonne")
    ) == {(n, 500): 1 for n in (11, 12, 13)}


def test_file_ingest_is_exactly_once_across_crash_and_quarantines_invalid_input(
    spark, source, state
):
    write_files(
        source,
        {
            "a [1].csv": make_figure_csv("E 001 F1 2020 A 1", "E 001 F1 2020 A x"),
            "wrong.csv": "a,b\n1,2",
        },
    )
    ValueFileIngestJob(spark, str(source), str(state)).catch_up()
    delete_last_commit(state)
    write_files(
        source,
        {
            "b.csv": make_figure_csv("E 001 F1 2020 A 1"),
            "long.csv": f"{HEADER}\n,,,,,,,",
            "empty.csv": "",
        },
    )

    job = ValueFileIngestJob(spark, str(source), str(state))
    assert row_counts(job.catch_up()) == {
        ("E", "001", "F1", 2020, "A", 1, 1000, "Official"): 2
    }
    assert row_counts(job.set_aside().select("file", "outcome")) == {
        ("a [1].csv", "unreadable_value"): 1,
        ("wrong.csv", "refused_file"): 1,
        ("empty.csv", "refused_file"): 1,
        ("long.csv", "too_long"): 1,
    }


def test_query_ingests_new_files_from_snapshot_revision_feed(spark, tmp_path, state):
    feed_dir = tmp_path / "trade_revisions.parquet"
    feed_dir.mkdir()
    for revision_id in (1, 2):
        revision = make_revision(
            revision_id, "value", "E 001 F1 2020 A 1", issued=revision_id
        )
        pq.write_table(
            make_arrow_table(schema.REVISIONS, [revision]),
            feed_dir / f"part-{revision_id}.parquet",
        )
        latest_df = queries.stream_latest_figures(spark, str(tmp_path), str(state))
        assert row_counts(latest_df.select("revision_id")) == {(revision_id,): 1}


def test_query_rerun_with_existing_state_is_idempotent(spark, awkward, state):
    first_run_counts = row_counts(
        queries.stream_file_ingest(spark, awkward, str(state))
    )
    assert (
        row_counts(queries.stream_file_ingest(spark, awkward, str(state)))
        == first_run_counts
    )
