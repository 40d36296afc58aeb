"""Mart writes reuse the shuffle from their join or aggregation. All test data is synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_reference_sql
from tests.made_up import (
    make_figure_csv,
    make_dataframe,
    make_revision,
    write_release,
    write_snapshot,
)
from tests.settings import scoped_settings
from tidebook import schema
from tidebook.models import marts, staging
from tidebook.models import queries as models
from tidebook.operators.yearly import plan_partitions
from tidebook.plans import build, refresh
from tidebook.plans import queries as plans
from tidebook.revisions.merge import update_marts
from tidebook.sources.folders import materialize
from tidebook.sources.snapshot import Snapshot

FIGURES = ["E 001 F1 2019 A 1", "E 002 F2 2020 A 2"]
EXPECTED_SHUFFLE_COUNTS = [
    ("mart_price_trends", 1),
    ("mart_top_exporters", 1),
    ("mart_trade_combined", 2),
]


@pytest.fixture
def folder(tmp_path):
    csv_contents = {
        "commodity": "Code,Name,Group\nF1,Cod,1",
        "country": "UN_Code,Name_En\n001,Aldora",
    }
    csv_contents |= dict.fromkeys(["value", "quantity"], make_figure_csv(*FIGURES))
    release = {
        f"{name}_files": [(1, "part.csv", content)]
        for name, content in csv_contents.items()
    }
    return write_snapshot(tmp_path / "snapshot", FIGURES, FIGURES, **release)


def count_shuffles(df) -> int:
    return len(
        re.findall(r"\bExchange ", df._jdf.queryExecution().executedPlan().toString())
    )


@pytest.fixture
def mart_writes(monkeypatch):
    """Record the mart name and shuffle count for each mart write."""
    writes = []

    def make_write_spy(original_write):
        def record_write(writer, target, **options):
            writes.extend(
                (name, count_shuffles(writer._df))
                for name in schema.MARTS
                if name in target
            )
            original_write(writer, target, **options)

        return record_write

    for method in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_write_spy(getattr(DataFrameWriter, method))
        )
    return writes


def load_staged_inputs(spark, snapshot_dir):
    raw_tables = Snapshot(spark, snapshot_dir).raw_tables()
    return (
        staging.VALUES.rows(raw_tables.value),
        staging.QUANTITIES.rows(raw_tables.quantity),
        raw_tables.country,
        raw_tables.commodity,
    )


def test_partitions_are_balanced_and_span_few_years_despite_skew(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "nullif(greatest(id % 20, 15), 19) AS trade_year", "id AS key"
    )
    partition_plan = plan_partitions(skewed_df, "key", share_rows=1000)
    assignments = (
        partition_plan.deal(partition_plan.assign(skewed_df))
        .select(F.spark_partition_id(), "trade_year")
        .collect()
    )
    assert len(assignments) == 20_000
    assert max(Counter(partition_id for partition_id, _ in assignments).values()) < 1200
    assert len(set(assignments)) < 20 + 5


@pytest.mark.parametrize("share_rows", [20, 1000], ids=["crowded", "ordinary"])
def test_year_partitioned_marts_match_reference_sql(spark, tmp_path, share_rows):
    codes = ("F1", "F2", "F3", "F9", "-")
    years = ("-", -5, 0, 2020)
    lines = [
        f"E {country} {code} {year} A 3"
        for country in ("001", "002", "-")
        for code in codes
        for year in years
    ]
    commodities = [
        ("F1", "Cod", "1"),
        ("F2", "Cod", "1"),
        ("F2", "Ling", None),
        ("F3", None, "2"),
        (None, "Eel", "3"),
    ]
    snapshot_dir = write_snapshot(
        tmp_path,
        lines + ["E 001 F1 2020 E 7"] * 30,
        lines[::3] * 2,
        ref_commodity=commodities,
    )
    combined_df = materialize(
        marts.combine_by_year(*load_staged_inputs(spark, snapshot_dir), share_rows)
    )
    assert_same_rows(
        combined_df, run_reference_sql(snapshot_dir, "mart_trade_combined")
    )
    for name in marts.SUMMARIES:
        assert_same_rows(
            marts.summarize_by_year(name, combined_df, share_rows),
            run_reference_sql(snapshot_dir, name),
        )


def test_commodity_lookup_is_shuffled_when_too_large_to_broadcast(spark, tmp_path):
    lines = [f"E 001 F{n % 300} {2000 + n % 7} A {n + 1}" for n in range(2000)]
    commodities = [(f"F{n % 2000}", f"Fish {n}", "1") for n in range(50, 2100)]
    snapshot_dir = write_snapshot(
        tmp_path, lines, lines[::2], ref_commodity=commodities
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5000"}):
        combined_df = marts.combine_by_year(
            *load_staged_inputs(spark, snapshot_dir), share_rows=250
        )
        assert count_shuffles(combined_df) == 3
        assert_same_rows(
            combined_df, run_reference_sql(snapshot_dir, "mart_trade_combined")
        )


def test_join_key_skewed_on_both_sides_is_spread_across_partitions(spark, tmp_path):
    lines = [FIGURES[0]] * 2000 + [FIGURES[1]]
    combined_df = marts.combine_by_year(
        *load_staged_inputs(spark, write_snapshot(tmp_path, lines, lines))
    )
    partition_sizes = dict(
        combined_df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 2000**2 + 1
    assert max(partition_sizes) < 0.5 * 2000**2


def test_restarted_refresh_shuffles_each_mart_input_once_per_build(
    spark, folder, mart_writes
):
    plans.refresh_restart(spark, folder)
    assert sorted(mart_writes) == sorted(2 * EXPECTED_SHUFFLE_COUNTS)


def test_incremental_update_shuffles_each_mart_input_once(spark, folder, mart_writes):
    warehouse = Snapshot(spark, folder).sandbox(*schema.RAW_TABLES)
    build.build_all(warehouse)
    mart_writes.clear()
    update_marts(
        warehouse,
        make_dataframe(
            spark,
            schema.REVISIONS,
            [make_revision(1, "value", "E 001 F1 2020 A 5", issued=1)],
        ),
    )
    assert sorted(mart_writes) == EXPECTED_SHUFFLE_COUNTS


def test_combined_mart_uses_two_shuffles_in_full_and_standalone_builds(
    spark, folder, mart_writes
):
    plans.build_models(spark, folder)
    models.mart_trade_combined(spark, folder)
    assert sorted(mart_writes) == [*EXPECTED_SHUFFLE_COUNTS, ("mart_trade_combined", 2)]


def test_weekly_refresh_shuffles_each_mart_input_once(warehouse, tmp_path, mart_writes):
    refresh.refresh(warehouse, write_release(tmp_path, FIGURES, FIGURES))
    assert sorted(mart_writes) == EXPECTED_SHUFFLE_COUNTS
