"""Tests for loading a release into the raw tables."""

import pytest

from tests.compare import row_counts
from tests.made_up import (
    HEADER,
    make_figure,
    make_figure_csv,
    figures,
    write_files,
    write_release,
    write_snapshot,
)
from tidebook import schema
from tidebook.plans import load, queries
from tidebook.sources import layouts


def test_load_overwrites_table_and_reports_every_file(spark, warehouse, tmp_path):
    table = warehouse.raw("raw_trade_value").replace(
        figures(spark, "I 002 F2 1999 A 1")
    )
    contents = {
        "value/good.csv": make_figure_csv("E 001 F1 2020 A 5", "E 001 F1 2020 A 5")
        + "\n1,2,3,4,5,6,7,\n",
        "value/header only.csv": HEADER,
        "value/wrong header.csv": "a,b\n1,2,3\n",
        "value/blank.csv": " \n",
        "value/empty.csv": "",
    }
    report = load.load_extract(
        warehouse, write_files(tmp_path, contents), layouts.VALUE
    )
    assert report == load.LoadReport(
        table_name="raw_trade_value",
        files_loaded=2,
        refused_files=("blank.csv", "empty.csv", "wrong header.csv"),
        records_skipped=1,
        rows_before=1,
        rows_loaded=2,
    )
    assert row_counts(table.read()) == {make_figure("E 001 F1 2020 A 5"): 2}


def test_load_without_valid_files_produces_empty_table(warehouse, tmp_path):
    report = load.load_extract(
        warehouse, write_files(tmp_path, {"country/empty.csv": ""}), layouts.COUNTRY
    )
    assert (report.files_loaded, report.refused_files, report.rows_loaded) == (
        0,
        ("empty.csv",),
        0,
    )


def test_loads_release_in_publisher_format(warehouse, tmp_path):
    reports = load.load_release(
        warehouse, write_release(tmp_path, ["E 001 F1 2020 A 5"], [])
    )
    assert [report.rows_loaded for report in reports] == [1, 0, 2, 2]
    assert {
        name: warehouse.raw(name).read().schema for name in schema.RAW_TABLES
    } == schema.RAW_TABLES


def test_incomplete_release_fails_before_overwriting_tables(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="quantity"):
        load.load_release(
            warehouse,
            write_files(
                tmp_path, {"value/a.csv": make_figure_csv("E 001 F1 2020 A 5")}
            ),
        )
    assert not warehouse.raw("raw_trade_value").attach()


def test_checked_load_stops_at_first_table_with_invalid_or_missing_files(
    spark, tmp_path
):
    loadable_csv = (
        make_figure_csv("E 001 F1 2020 A 5", "E 001 F1 2021 A 5") + "\n1,2,3,4,5,6,7,8"
    )
    files = {
        "value_files": [(1, "v.csv", loadable_csv)],
        "quantity_files": [
            (1, "z.csv", HEADER.replace("PERIOD", "YEAR")),
            (2, "a/é.csv", ""),
            (3, "a/é.csv", loadable_csv),
        ],
        "commodity_files": [(1, "narrow.csv", "Code,Name\nF1,Cod")],
        "country_files": [(1, "c.csv", "UN_Code\n001")],
    }
    folder = write_snapshot(
        tmp_path, ["I 002 F2 1999 A 1"], ["I 002 F2 1999 A 1"], **files
    )
    report = queries.checked_load(spark, folder).collect()
    assert [row[:6] for row in report] == [
        (1, "raw_trade_value", "replaced", 0, None, 2),
        (1, "raw_trade_quantity", "failed", 2, "a/é.csv", 1),
        (1, "ref_commodity", "not_run", None, None, 2),
        (1, "ref_country", "not_run", None, None, 2),
        (2, "raw_trade_value", "replaced", 0, None, 2),
        (2, "raw_trade_quantity", "replaced", 0, None, 2),
        (2, "ref_commodity", "failed", 0, None, 2),
        (2, "ref_country", "not_run", None, None, 2),
    ]
    assert [bool(row.message) for row in report] == [
        row.outcome == "failed" for row in report
    ]
    assert "z.csv lacks PERIOD" in report[1].message
