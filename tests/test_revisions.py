"""Tests for merging revisions into stored tables and for revision history."""

from datetime import date

from tests.compare import assert_same_rows, row_counts, run_reference_sql
from tests.made_up import (
    make_figure,
    figures,
    make_dataframe,
    make_revision,
    write_snapshot,
)
from tests.settings import scoped_settings
from tidebook import schema
from tidebook.models import marts
from tidebook.plans.build import build_all
from tidebook.revisions import history, merge
from tidebook.sources.snapshot import Snapshot


def test_merge_replaces_all_rows_for_key_with_latest_revision_and_is_idempotent(
    spark, tmp_path
):
    initial_lines = [
        "E 001 F1 2020 A 1",
        "E 001 F1 2020 A 2",
        "E 001 F2 2020 A 3",
        "E 001 F1 _2020 A 4",
        "E - F1 2020 A 5",
    ]
    revisions = [
        make_revision(9, "value", "E 001 F1 2020 A 10", issued=1, received=50),
        make_revision(1, "value", "E 001 F1 2020", issued=2),
        *[make_revision(2, "value", "E 001 F1 2020 E 20", issued=2)] * 2,
        make_revision(3, "value", "E 001 F2 2020", issued=1),
        make_revision(4, "value", "E 002 F2 2020 A -", issued=1),
        make_revision(5, "value", "E - F1 2020", issued=1),
        make_revision(6, "quantity", "E 001 F1 _2020", issued=1),
        make_revision(7, "value", "E 001 F1 FY10", issued=1),
    ]
    initial_lines += ["E 001 F1 1999 A 6", "E 001 F1 - A 7", "E 001 F1 FY11 A 8"]
    snapshot_dir = write_snapshot(tmp_path, [*initial_lines, "E 001 F1 FY10 A 9"])
    warehouse = Snapshot(spark, snapshot_dir).sandbox(
        "raw_trade_value", "raw_trade_quantity"
    )
    expected = ["E 001 F1 2020 E 20", "E 002 F2 2020 A -", *initial_lines[3:]]
    for _ in range(2):
        merge.merge_into_raw(
            warehouse, make_dataframe(spark, schema.REVISIONS, revisions)
        )
        assert row_counts(warehouse.raw("raw_trade_value").read()) == dict.fromkeys(
            map(make_figure, expected), 1
        )


def test_incremental_update_of_affected_years_matches_full_rebuild(spark, tmp_path):
    initial_lines = [f"E 001 F1 {year} A 1" for year in (2018, 2019, 2020)]
    revisions = [
        make_revision(1, "value", "E 001 F1 2019", issued=1),
        make_revision(2, "quantity", "E 001 F1 2020 A 4", issued=1),
        make_revision(3, "value", "E 002 F2 _2021 A 9", issued=1),
    ]
    warehouse = Snapshot(
        spark, write_snapshot(tmp_path, initial_lines, initial_lines)
    ).sandbox(*schema.RAW_TABLES)
    build_all(warehouse)

    def get_unaffected_files() -> set[str]:
        return {
            path
            for df in warehouse.marts().values()
            for path in df.inputFiles()
            if "=2018" in path
        }

    files_before = get_unaffected_files()
    assert merge.update_marts(
        warehouse, make_dataframe(spark, schema.REVISIONS, revisions)
    ) == [2019, 2020, 2021]
    assert len(files_before) == len(schema.MARTS)
    assert get_unaffected_files() == files_before
    combined_df = marts.trade_combined(warehouse.raw_tables())
    assert_same_rows(warehouse.mart("mart_trade_combined").read(), combined_df)
    for name, summarize in marts.SUMMARIES.items():
        assert_same_rows(
            warehouse.mart(name).read(), summarize(marts.filter_trusted(combined_df))
        )


def test_commodity_merge_retains_retired_codes(spark, warehouse):
    old_rows = [
        ("A", "kept", None),
        ("B", None, "1"),
        ("B", "former", "1"),
        ("C", "retired", "1"),
        (None, "x", "1"),
    ]
    new_rows = [("A", "kept", None), ("B", None, "1"), ("D", "new", "2")]
    lookup_table = warehouse.raw("ref_commodity").replace(
        make_dataframe(spark, schema.REF_COMMODITY, old_rows)
    )
    audit_table = merge.merge_commodities(
        warehouse, make_dataframe(spark, schema.REF_COMMODITY, new_rows)
    )
    assert set(row_counts(lookup_table.read())) == {*new_rows, ("C", "retired", "1")}
    assert set(
        row_counts(
            audit_table.read().select("fao_code", "merge_state", "previous_name")
        )
    ) == {
        ("A", "unchanged", None),
        ("B", "changed", "former"),
        ("C", "retired", None),
        ("D", "added", None),
    }


def test_hot_key_versions_are_numbered_correctly_across_partitions(spark, awkward):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        versions_df = history.versions(
            Snapshot(spark, awkward).table("trade_revisions"), hot_rows=2
        )
        assert_same_rows(versions_df, run_reference_sql(awkward, "revision_history"))


def test_as_of_dates_use_midnight_utc_regardless_of_session_time_zone(spark):
    revisions_df = make_dataframe(
        spark,
        schema.REVISIONS,
        [make_revision(1, "value", "E 001 F1 2020 A 5", issued=0, received=24)],
    )
    as_of_dates = [date(2025, 1, 7), date(2025, 1, 8)]
    with scoped_settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        exports_df = history.get_exports_as_of(
            figures(spark, "E 001 F1 2020 A 1"), revisions_df, as_of_dates
        )
        assert dict(exports_df.select("known_on", "export_value_usd").collect()) == {
            as_of_dates[0]: 1000,
            as_of_dates[1]: 5000,
        }
