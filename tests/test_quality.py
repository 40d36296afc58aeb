"""Tests for declarative data quality checks, quarantine tables and the data dictionary."""

import pytest

from tests.compare import row_counts, run_reference_sql
from tests.made_up import COUNTRIES, make_figure, figures, make_dataframe
from tidebook import schema
from tidebook.models import staging, star
from tidebook.quality import figures as reports
from tidebook.quality import intake, queries, repair, rules
from tidebook.sources import csv_files, layouts

TESTS = (
    rules.NotNull("mart_trade_combined", "trade_year"),
    rules.NotNull("mart_trade_combined", "trade_flow_code"),
    rules.AcceptedValues("mart_trade_combined", "trade_flow_code", ("E",)),
    rules.NotNull("mart_trade_combined", "value_usd"),
)


def test_each_quality_check_counts_and_lists_its_failing_rows(spark):
    rows = [(2020, "E", 1.0), (None, "e", 2.0), (None, "e", 2.0), (2020, None, 3.0)]
    models = {
        "mart_trade_combined": make_dataframe(
            spark, "trade_year bigint, trade_flow_code string, value_usd double", rows
        )
    }
    report = rules.run_tests(models, TESTS)
    assert list(report.failures.values()) == [2, 1, 2, 0]
    assert not report.passed
    assert row_counts(
        rules.failing_rows(models, TESTS).select(
            "column_name", "test_name", "value_usd"
        )
    ) == {
        ("trade_year", "not_null", 2): 2,
        ("trade_flow_code", "accepted_values", 2): 2,
        ("trade_flow_code", "not_null", 3): 1,
    }


def test_empty_marts_pass_all_quality_checks(spark):
    report = rules.run_tests(
        {
            name: make_dataframe(spark, mart_schema, [])
            for name, mart_schema in schema.MARTS.items()
        }
    )
    assert report.passed
    assert row_counts(report.to_frame(spark).select("failures", "status")) == {
        (0, "pass"): 8
    }


def test_records_with_extra_fields_are_quarantined_with_file_name(spark, warehouse):
    files_df = make_dataframe(
        spark,
        "file string, content string",
        [("good", "a,b,c\n1,2,3,\n1,2,3,\n1"), ("narrow", "a\n1,2")],
    )
    quarantine = warehouse.raw("quarantine")
    intake.audit_files(
        {"commodity": csv_files.parse_files(files_df, layouts.COMMODITY_LAYOUT)},
        quarantine,
    )
    quarantined_df = quarantine.read().select("file", "record", "occurrences")
    assert set(row_counts(quarantined_df)) == {
        ("good", "1,2,3,", 2),
        ("narrow", "1,2", 1),
    }


def test_rows_dropped_in_staging_are_quarantined_with_outcome(spark, warehouse):
    quarantine = warehouse.staging("quarantine")
    intake.audit_staging(
        {"value": figures(spark, "E 001 F1 2020 A 1", *["E 001 F1 2020 A 0"] * 2)},
        quarantine,
    )
    assert row_counts(quarantine.read().select("dataset", "value", "outcome")) == {
        ("value", "0", "not_positive"): 2
    }


def test_column_profile_handles_empty_tables_and_breaks_ties_by_code_point(spark):
    text_df = make_dataframe(
        spark, "text string", [("b",), ("B",), ("b",), ("B",), (" 🐟",), (None,)]
    )
    assert set(
        row_counts(intake.profile_columns({"full": text_df, "empty": text_df.limit(0)}))
    ) == {
        ("full", "text", 6, 1, 3, 1, 2, "B", 2),
        ("empty", "text", 0, 0, 0, 0, None, None, 0),
    }


def test_release_diff_detects_changed_values_and_duplicates_but_ignores_formatting(
    spark,
):
    old_lines = [
        "E 001 same - A 5",
        "E 001 split 2020 A 1",
        "E 001 split 2020 A 3",
        "E 001 repeat 2020 A 1",
    ]
    new_lines = [
        "E 001 same - A 5.0",
        *["E 001 split 2020 A 2", "E 001 repeat 2020 A 1"] * 2,
    ]
    diff_df = reports.diff_staged_values(
        *(
            staging.VALUES.rows(figures(spark, *lines))
            for lines in (old_lines, new_lines)
        )
    )
    assert dict(diff_df.select("commodity_fao_code", "difference").collect()) == {
        "split": "changed",
        "repeat": "changed",
    }


def test_data_dictionary_documents_and_profiles_every_mart_column(spark, awkward):
    entries = {
        (row.model, row.column_name): row
        for row in queries.mart_dictionary(spark, awkward).collect()
    }
    expected_marts = {name: run_reference_sql(awkward, name) for name in schema.MARTS}
    assert {key: (row.row_count, row.null_count) for key, row in entries.items()} == {
        (name, column): (table.num_rows, table[column].null_count)
        for name, table in expected_marts.items()
        for column in table.column_names
    }
    assert all(row.description and row.built_from for row in entries.values())
    assert (
        entries["mart_trade_combined", "trade_flow_code"].tests
        == "not_null, accepted_values"
    )


def test_repair_fixes_only_unambiguous_formatting_and_is_idempotent(spark):
    commodities = [(code, None, None) for code in ("034.1", "034.1", "07", "7")]
    lookups = make_dataframe(spark, schema.REF_COUNTRY, COUNTRIES), make_dataframe(
        spark, schema.REF_COMMODITY, commodities
    )
    cases = {
        "_e 1_ _34.1 _2010.0 a_ -1,234.5_": ("E 001 034.1 2010 A -1234.5", 6),
        "é 9 007 FY10 - 12,34": ("é 9 007 FY10 - 12,34", 0),
        "- - 07 2010.00 N ...": ("- - 07 2010.00 N ...", 0),
    }
    repaired_df = repair.repair_figures(figures(spark, *cases, *cases), *lookups)
    assert row_counts(repaired_df) == {
        (*make_figure(line), repair_count): 2 for line, repair_count in cases.values()
    }
    assert row_counts(
        repair.repair_figures(repaired_df, *lookups).select("repaired_fields")
    ) == {(0,): 6}


@pytest.mark.parametrize("listed", [["a", "a", "b"], ["a"]], ids=["repeated", "absent"])
def test_dimension_validation_rejects_duplicate_or_missing_keys(spark, listed):
    with pytest.raises(ValueError, match="rows for code"):
        star.validate_dimension(
            make_dataframe(spark, "code string", zip(listed)),
            make_dataframe(spark, "code string", zip("ab")),
            "code",
        )
