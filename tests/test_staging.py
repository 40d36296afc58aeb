"""Tests for row filtering and numeric parsing in the staging layer."""

import math
import re
from itertools import product

import pytest
from pyspark.errors import PySparkException

from tests.compare import row_counts
from tests.made_up import figures, make_dataframe
from tidebook import schema
from tidebook.models import staging
from tidebook.plans.build import publish_staging


def generate_all_strings(max_length: int, alphabet: str) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_value_is_kept_iff_positive_decimal(spark):
    inputs = generate_all_strings(4, "07.e-+ d\t") + [
        "1e400",
        "1e-400",
        "0x1p3",
        "Infinity",
        "inf",
        "NaN",
        "1_0",
        "1,5",
        "٣",
    ]
    raw_df = make_dataframe(
        spark,
        schema.RAW_FIGURES,
        [("E", "001", text, None, "2020", "A", text) for text in inputs],
    )

    def parse_amount(text: str) -> float:
        try:
            return float(text) if set(text) <= set("0123456789.e+- ") else math.nan
        except ValueError:
            return math.nan

    staged_df = staging.QUANTITIES.rows(raw_df).select(
        "commodity_fao_code", "quantity_tonnes"
    )
    assert dict(staged_df.collect()) == {
        text: parse_amount(text) for text in inputs if 0 < parse_amount(text) < math.inf
    }


def test_period_is_kept_iff_null_or_integer(spark):
    inputs = generate_all_strings(4, "02.-+ L\n") + [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "2010.0",
        "FY10",
        "２０１０",
    ]
    raw_df = make_dataframe(
        spark,
        schema.RAW_FIGURES,
        [("E", "001", text, None, text, "A", "1") for text in [*inputs, None]],
    )
    expected_years = {
        text: int(text)
        for text in inputs
        if re.fullmatch(" *[+-]?[0-9]+ *", text) and int(text) < 2**63
    }
    assert dict(
        staging.VALUES.rows(raw_df).select("commodity_fao_code", "trade_year").collect()
    ) == expected_years | {None: None}


def test_values_are_scaled_to_usd_and_assigned_quality_labels(spark):
    raw_df = figures(
        spark,
        *(f"E 001 F1 2020 {status} 1.5" for status in ("A", "E", "X", "n", "N", "-")),
    )
    assert set(
        row_counts(
            staging.VALUES.rows(raw_df).select(
                "data_quality_flag", "data_quality_label", "value_usd"
            )
        )
    ) == {
        ("A", "Official", 1500),
        ("E", "Estimated", 1500),
        ("X", "Other", 1500),
        ("n", "Other", 1500),
    }


def test_first_matching_rule_determines_outcome(spark):
    cases = {
        "FY10 - x": "null_status",
        "FY10 N -": "not_significant",
        "FY10 A -": "null_value",
        "FY10 A x": "unreadable_value",
        "FY10 A -0.5": "not_positive",
        "FY10 A 1": "unreadable_period",
        "- A 1": "kept",
    }
    classified_df = staging.with_outcome(
        figures(spark, *(f"E 001 F1 {case}" for case in cases))
    )
    assert [row.outcome for row in classified_df.collect()] == list(cases.values())


def test_strict_mode_raises_only_for_unparseable_numbers_in_otherwise_valid_rows(spark):
    tolerated_df = figures(
        spark, "E 001 F1 2020 A 1", "E 001 F1 2020 N x", "E 001 F1 2020 A 0"
    )
    assert staging.VALUES.rows(tolerated_df, strict=True).count() == 1
    with pytest.raises(PySparkException, match="Unreadable number.*FY10"):
        staging.VALUES.rows(figures(spark, "E 001 F1 FY10 A 1"), strict=True).collect()


def test_staging_views_reflect_raw_table_changes(spark, warehouse):
    raw_table = warehouse.raw("raw_trade_value").replace(
        figures(spark, "E 001 F1 2020 A 1")
    )
    publish_staging(warehouse, staging.VALUES)
    assert row_counts(
        warehouse.staging_view("stg_trade_value").select("value_usd")
    ) == {(1000,): 1}

    raw_table.replace(figures(spark, "E 001 F1 2020 A 2", "E 001 F1 2020 A 1,5"))
    assert row_counts(
        warehouse.staging_view("stg_trade_value").select("value_usd")
    ) == {(2000,): 1}
    quarantined_df = warehouse.staging_view("stg_trade_value_unreadable")
    assert row_counts(quarantined_df.select("value", "outcome")) == {
        ("1,5", "unreadable_value"): 1
    }

    publish_staging(warehouse, staging.VALUES, strict=True)
    with pytest.raises(PySparkException, match="Unreadable number"):
        warehouse.staging_view("stg_trade_value").collect()
