"""Tests for the dashboard cube. All data is synthetic, including the edge-case years."""

from tests.compare import assert_same_rows, run_reference_sql
from tests.made_up import write_snapshot
from tidebook.models.queries import trade
from tidebook.serving import dashboard
from tidebook.sources.snapshot import Snapshot


def build_cube(spark, folder):
    return dashboard.cube(
        trade(spark, folder, "isscaap_group"),
        Snapshot(spark, folder).table("ref_country"),
    )


def test_counts_distinct_commodities_across_groups_continents_and_distant_years(
    spark, tmp_path
):
    years = ("-", -65, -1, 0, 63, 64, 1983, 1984, 2**63 - 1, -(2**63))
    codes = ("F1", "F2", "F9", "-")
    lines = [
        f"E {country} {code} {year} A 3"
        for country in ("001", "002", "-")
        for code in codes
        for year in years
    ]
    commodities = [
        ("F1", "Cod", "1"),
        ("F1", "Cod", "2"),
        ("F2", "Ling", "1"),
        ("F2", "Ling", None),
    ]
    folder = write_snapshot(
        tmp_path,
        [*lines[::3], "I 001 - 2020 A 1"],
        lines[::2],
        ref_commodity=commodities,
    )
    assert_same_rows(
        build_cube(spark, folder), run_reference_sql(folder, "dashboard_cube")
    )


def test_preaggregates_years_per_commodity_before_cube_expansion(spark, tmp_path):
    lines = [
        f"E 001 F{code} {year} A 1" for code in range(100) for year in range(1984, 2024)
    ]
    cube_input_df = spark.read.parquet(
        *build_cube(spark, write_snapshot(tmp_path, lines)).inputFiles()
    )
    assert cube_input_df.count() < len(lines) / 10
