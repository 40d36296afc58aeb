"""Tests for the weekly refresh, restart recovery and backfills."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import row_counts
from tests.made_up import write_release, write_snapshot
from tidebook.plans import backfill, build, refresh
from tidebook.plans.inventory import build_inventory
from tidebook.schema import MARTS, RAW_TABLES
from tidebook.sources.snapshot import Snapshot
from tidebook.sources.warehouse import Warehouse

OLD_USD, NEW_USD = 1000, 7000


@pytest.fixture
def loaded(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path / "old", ["E 001 F1 2019 A 1"], ["E 001 F1 2019 A 1"]
    )
    return Snapshot(spark, snapshot_dir).sandbox(*RAW_TABLES)


def get_total_values_usd(warehouse: Warehouse) -> list[float]:
    return [
        row.total_value_usd for row in build_inventory(warehouse, "marts").collect()
    ]


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse with its files intact and an empty catalog, as a new process without a metastore would."""
    for database in warehouse.databases:
        for table in warehouse.spark.sql(f"SHOW TABLES IN {database}").collect():
            object_type = "VIEW" if database == warehouse.staging_database else "TABLE"
            warehouse.spark.sql(f"DROP {object_type} {database}.{table.tableName}")
    return Warehouse.open(warehouse.spark, warehouse.root, *warehouse.databases)


def test_refresh_interrupted_after_each_stage_writes_each_table_once(loaded, tmp_path):
    build.build_all(loaded)
    release = write_release(
        tmp_path / "new", ["E 002 F2 2020 A 7"], ["E 002 F2 2020 A 1"]
    )
    expected_by_stage = {
        refresh.LOADED: [OLD_USD, OLD_USD, OLD_USD],
        refresh.COMBINED: [NEW_USD, OLD_USD, OLD_USD],
        refresh.SUMMARISED: [NEW_USD, NEW_USD, NEW_USD],
    }
    for last_stage, expected in expected_by_stage.items():

        def interrupt_after_stage(stage: str, last_stage: str = last_stage) -> None:
            if stage == last_stage:
                raise InterruptedError

        with pytest.raises(InterruptedError):
            refresh.refresh(
                simulate_restart(loaded),
                release,
                "week 1",
                on_progress=interrupt_after_stage,
            )
        assert get_total_values_usd(loaded) == expected

    report = refresh.refresh(simulate_restart(loaded), release, "week 1")
    assert report.loads == []
    assert report.quality.passed
    assert [len(loaded.mart(name).superseded_folders()) for name in MARTS] == [1, 1, 1]


def test_new_run_reloads_same_directory_and_quality_failures_do_not_roll_back(
    warehouse, tmp_path
):
    refresh.refresh(warehouse, write_release(tmp_path, ["E 001 F1 2019 A 1"], []))
    report = refresh.refresh(
        warehouse,
        write_release(tmp_path, ["E 002 F2 2020 A 7", "? 002 F2 2020 A 1"], []),
    )
    assert [(test.column, test.name) for test in report.quality.failed] == [
        ("trade_flow_code", "accepted_values")
    ]
    assert get_total_values_usd(warehouse) == [8000, 7000, None]


def test_strict_build_fails_before_writing_marts(spark, tmp_path):
    warehouse = Snapshot(
        spark, write_snapshot(tmp_path, ["E 001 F1 2019 A 1,5"])
    ).sandbox(*RAW_TABLES)
    with pytest.raises(PySparkException, match="Unreadable number"):
        build.build_all(warehouse, strict=True)
    assert not warehouse.mart("mart_trade_combined").attach()


def test_backfill_overwrites_only_requested_years_and_is_idempotent(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path / "old", [f"E 001 F1 {year} A 1" for year in ("-", 2019, 2020, 2021)]
    )
    release = write_release(
        tmp_path / "new",
        [f"E 001 F1 {year} A 7" for year in ("-", 2019, 2020, 2022)],
        [],
    )
    warehouse = Snapshot(spark, snapshot_dir).sandbox("raw_trade_value")
    for _ in range(2):
        history_df = backfill.backfill(warehouse, release, 2020, 2021).read()
        yearly_totals_df = history_df.groupBy("trade_year").agg(F.sum("value_usd"))
        assert set(row_counts(yearly_totals_df)) == {
            (None, OLD_USD),
            (2019, OLD_USD),
            (2020, NEW_USD),
        }


def test_backfill_rejects_reversed_year_range(warehouse, tmp_path):
    with pytest.raises(ValueError, match="after the last"):
        backfill.backfill(warehouse, str(tmp_path), 2021, 2020)
