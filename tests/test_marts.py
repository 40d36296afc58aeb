"""Tests for the marts against hand-computed results, and for the per-key totals used in place of the wide mart."""

import pytest

from tests.compare import assert_same_rows, row_counts
from tests.made_up import write_snapshot
from tidebook.models import marts, totals
from tidebook.sources.snapshot import Snapshot

SHRIMPS = "Shrimps, frozen"
VALUES = [
    "E 001 F1 2010 A 100",
    "E 001 F1 2011 E 200",
    "E 002 F1 2010 A 50",
    "E 002 F1 2010 N 0.2",
    "I 001 F1 2010 X 30",
    "E 999 F1 2010 A 10",
    "E 001 F9 2010 A 10",
    "E 001 F1 2012 - 5",
    "E 001 F1 2012 A -",
    "R 001 F1 2012 A 0",
    "R 002 F2 2012 A 12",
]
QUANTITIES = [
    "E 001 F1 2010 A 20",
    "E 001 F1 2011 A 25",
    "E 002 F1 2010 A 10",
    "E 002 F1 2010 E 5",
    "I 001 F1 2010 A 3",
    "E 999 F1 2010 A 2",
    "E 001 F9 2010 N 2",
    "E 111 F1 2010 A 9",
]


@pytest.fixture
def raw(spark, tmp_path):
    return Snapshot(spark, write_snapshot(tmp_path, VALUES, QUANTITIES)).raw_tables()


def test_trade_combined_keeps_unmatched_values_and_fans_out_on_multiple_quantities(raw):
    columns = [
        "trade_flow_label",
        "country_name",
        "commodity_name",
        "value_usd",
        "unit_price_usd_per_tonne",
    ]
    assert row_counts(marts.trade_combined(raw).select(columns)) == {
        ("Export", "Aldora", SHRIMPS, 100_000, 5000): 1,
        ("Export", "Aldora", SHRIMPS, 200_000, 8000): 1,
        ("Export", "Aldora", None, 10_000, None): 1,
        ("Export", "Brevia", SHRIMPS, 50_000, 5000): 1,
        ("Export", "Brevia", SHRIMPS, 50_000, 10_000): 1,
        ("Export", None, SHRIMPS, 10_000, 5000): 1,
        ("Import", "Aldora", SHRIMPS, 30_000, 10_000): 1,
        ("Reexport", "Brevia", "Salmon, fresh", 12_000, None): 1,
    }


def test_top_exporters_uses_unweighted_mean_price(raw):
    assert row_counts(
        marts.top_exporters(marts.filter_trusted(marts.trade_combined(raw)))
    ) == {
        ("Aldora", "ALD", SHRIMPS, "45", 2010, 2010.0, 100_000, 20, 5000, 1): 1,
        ("Aldora", "ALD", SHRIMPS, "45", 2011, 2010.0, 200_000, 25, 8000, 1): 1,
        ("Brevia", "BRE", SHRIMPS, "45", 2010, 2010.0, 100_000, 15, 7500, 2): 1,
    }


def test_price_trends_is_volume_weighted_and_includes_unmatched_countries(raw):
    assert row_counts(
        marts.price_trends(marts.filter_trusted(marts.trade_combined(raw)))
    ) == {
        (2010, SHRIMPS, "45", "Export", 210_000 / 37, 210_000, 37, 3): 1,
        (2011, SHRIMPS, "45", "Export", 8000, 200_000, 25, 1): 1,
    }


def test_filter_trusted_accepts_custom_flags(raw):
    assert row_counts(
        marts.filter_trusted(marts.trade_combined(raw), ["X"]).select("value_usd")
    ) == {(30_000,): 1}


@pytest.mark.parametrize("summarise", marts.SUMMARIES.values())
def test_per_key_totals_and_detail_rows_produce_same_summaries(
    spark, awkward, summarise
):
    raw = Snapshot(spark, awkward).raw_tables()
    trusted_df = marts.filter_trusted(marts.trade_combined(raw))
    assert_same_rows(
        summarise(totals.trade_totals(raw, *totals.NAME_COLUMNS)), summarise(trusted_df)
    )


def test_trade_totals_avoids_join_explosion_when_key_is_hot_on_both_sides(
    spark, tmp_path
):
    rows_per_side = 100_000
    folder = write_snapshot(
        tmp_path,
        ["E 001 F1 2010 A 2"] * rows_per_side,
        ["E 001 F1 2010 A 4"] * rows_per_side,
    )
    (row,) = totals.trade_totals(Snapshot(spark, folder).raw_tables()).collect()
    assert (row.row_count, row.value_usd, row.unit_price_usd_per_tonne) == (
        rows_per_side**2,
        2000 * rows_per_side**2,
        500,
    )


def test_trade_totals_rejects_unknown_lookup_column(raw):
    with pytest.raises(ValueError, match="harbour"):
        totals.trade_totals(raw, "harbour")
