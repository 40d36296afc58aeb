"""Tests for analytics and serving queries on small datasets with hand-calculated results."""

import math

import pytest

from tests.made_up import write_snapshot
from tidebook.analytics import queries as analytics
from tidebook.serving import queries as serving


def snapshot(snapshot_dir, figures: dict[str, tuple]) -> str:
    """Write a snapshot from a mapping of key to (value in thousands of USD, optional quantity in tonnes)."""
    lines = (
        [
            f"{key} A {amounts[measure_index]}"
            for key, amounts in figures.items()
            if measure_index < len(amounts)
        ]
        for measure_index in (0, 1)
    )
    return write_snapshot(snapshot_dir, *lines)


def assert_rows(result_df, expected):
    assert [
        tuple(row) for row in result_df.orderBy(result_df.columns).collect()
    ] == list(map(pytest.approx, expected))


def test_price_index_chains_fisher_links_and_carries_forward_across_gaps(
    spark, tmp_path
):
    figures = {
        "E 001 F1 2000": (1, 1),
        "E 001 F1 2001": (12, 3),
        "E 001 F3 2000": (3, 3),
        "E 001 F3 2001": (1, 1),
    }
    figures |= {
        "E 001 F1 2003": (50, 1),
        "E 001 F1 2004": (25, 1),
        "E 001 F3 2004": (9, 1),
    }
    lines = (
        [f"{key} A {amounts[measure_index]}" for key, amounts in figures.items()]
        for measure_index in (0, 1)
    )
    snapshot_dir = write_snapshot(
        tmp_path,
        *lines,
        ref_commodity=[("F1", "Shrimps", "45"), ("F3", "Prawns", "45")],
    )
    fisher_link = math.sqrt(7 / 4 * 13 / 4)
    assert_rows(
        analytics.chained_price_index(spark, snapshot_dir).drop("isscaap_group"),
        [
            (2000, 0, None, 100),
            (2001, 2, fisher_link, 100 * fisher_link),
            (2003, 0, None, 100 * fisher_link),
            (2004, 1, 0.5, 50 * fisher_link),
        ],
    )


def test_survival_excludes_left_censored_spells_and_right_censors_ongoing_spells(
    spark, tmp_path
):
    years_by_code = {
        "F1": [2000, 2001, 2003, 2005, 2006],
        "F2": [2001, 2002, 2006],
        "F3": [2002, 2003, 2004],
    }
    snapshot_dir = snapshot(
        tmp_path,
        {
            f"E 001 {code} {year}": (1,)
            for code in years_by_code
            for year in years_by_code[code]
        },
    )
    assert_rows(
        analytics.export_survival(spark, snapshot_dir),
        [("001", 1, 5, 1, 4 / 5), ("001", 2, 3, 1, 4 / 5 * 2 / 3), ("001", 3, 1, 1, 0)],
    )


def test_volatility_uses_only_price_changes_between_consecutive_years(spark, tmp_path):
    prices = {
        "F1": {2000: 1, 2001: 2, 2002: 1, 2004: 50, 2005: 50},
        "F2": {2000: 1, 2001: 9},
    }
    snapshot_dir = snapshot(
        tmp_path,
        {
            f"E 001 {code} {year}": (price, 1)
            for code in prices
            for year, price in prices[code].items()
        },
    )
    expected = [("Shrimps, frozen", "45", "Export", 3, math.log(2), 0.5, 2)]
    assert_rows(analytics.price_volatility(spark, snapshot_dir), expected)


def test_pareto_core_ends_at_first_commodity_reaching_80_percent_cumulative_share(
    spark, tmp_path
):
    figures = {"E 001 D 2000": (1,), "E 001 C -": (1,), "E 001 B 2000": (3,)}
    figures |= {"E 001 A 2000": (2,), "E 002 A 2001": (3,)}
    assert_rows(
        analytics.commodity_pareto(spark, snapshot(tmp_path, figures)),
        [
            ("A", 5000, 1, 0.5, True),
            ("B", 3000, 2, 0.8, True),
            ("C", 1000, 3, 0.9, False),
            ("D", 1000, 4, 1, False),
        ],
    )


def test_cube_distinguishes_null_dimension_values_from_totals(spark, tmp_path):
    figures = {
        "E 001 F1 2000": (1, 5),
        "E 001 F2 2001": (2,),
        "E 999 F1 2000": (4,),
        "? 001 F1 2000": (8,),
    }
    cube_df = serving.dashboard_cube(spark, snapshot(tmp_path, figures))
    assert cube_df.count() == 1 + 2 + 2 + 2 + 3 + 3 + 2 + 3
    measure_columns = ["total_value_usd", "total_tonnes", "commodity_count"]
    assert_rows(
        cube_df.where("NOT by_group AND NOT by_year").select(
            "by_continent", "continent", *measure_columns
        ),
        [
            (False, None, 7000, 5, 2),
            (True, None, 4000, None, 1),
            (True, "North", 3000, 5, 2),
        ],
    )


def test_rankings_ignore_floating_point_error_and_break_ties_by_name(spark, tmp_path):
    figures = {
        "E 001 F1 2000": (3e-4,),
        "E 002 F1 2000": (1e-4,),
        "E 002 F2 2000": (2e-4,),
        "E 002 F1 2001": (1,),
    }
    assert_rows(
        analytics.exporter_rankings(spark, snapshot(tmp_path, figures)),
        [
            (2000, "Aldora", 0.3, 0.5, 1, None),
            (2000, "Brevia", 0.3, 0.5, 2, None),
            (2001, "Brevia", 1000, 1, 1, 2),
        ],
    )


@pytest.mark.parametrize(
    ("question", "arguments", "expected"),
    [
        (serving.top_exporters, ("FRESH", 1985, 1), [("Aldora", 1, 6000)]),
        (serving.price_by_year, ("frozen", 1981), [(1985, 17_000, 10, 1700)]),
        (serving.continent_imports, (1985,), [("North", 2, 1000), ("South", 1, 9000)]),
        (serving.top_commodities, (1985, 1), [("Salmon, fresh", 1, 12_000)]),
        (
            serving.export_increase,
            ("salmon", 1980, 1985, 5),
            [("Brevia", 1, 4000, 6000, 2000)],
        ),
        (
            serving.top_commodity_by_volume,
            ("Aldora",),
            [("Aldora", "Shrimps, frozen", 3)],
        ),
        (
            serving.compare_countries,
            ("fresh", "Brevia", "Aldora", 1980, 1985),
            [(1980, 4e3, None), (1985, 6e3, 6e3)],
        ),
        (
            serving.share_of_total,
            ("fresh", ["Brevia"], 1980),
            [(10_000, 16_000, 0.625)],
        ),
        (serving.price_change, ("salmon", 1980, 1985), [(1000, 3000, 200)]),
        (
            serving.growth_multiple,
            (1980, 1985),
            [("Aldora", 2000, 14_000, 7), ("Brevia", 4000, 6000, 1.5)],
        ),
    ],
)
def test_serving_query_applies_its_parameters(
    spark, tmp_path, question, arguments, expected
):
    figures = {
        "E 001 F1 1980": (2, 1),
        "E 001 F1 1985": (8, 2),
        "E 001 F2 1985": (6, 2),
        "I 001 F2 1985": (1,),
    }
    figures |= {"E 002 F2 1980": (4, 4), "E 002 F2 1985": (6,), "I 002 F1 1985": (9, 8)}
    assert_rows(question(spark, snapshot(tmp_path, figures), *arguments), expected)
