"""Declarative data quality tests for the marts. Each test defines a failure predicate and fails if any row matches."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.columns import copies, count_mart_rows
from tidebook.models.marts import VALUE_COLUMNS
from tidebook.operators.combine import stack
from tidebook.schema import FLOW_LABELS
from tidebook.session import create_report_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NotNull:
    """Test that a model column contains no nulls."""

    name: ClassVar[str] = "not_null"
    model: str
    column: str

    def broken(self) -> Column:
        """Return a predicate that matches the rows failing this test."""
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Test that a model column contains only the given values. Nulls are ignored; use `NotNull` to check them."""

    name: ClassVar[str] = "accepted_values"
    model: str
    column: str
    values: tuple[str, ...]

    def broken(self) -> Column:
        """Return a predicate that matches the rows failing this test."""
        return ~F.col(self.column).isin(*self.values)


QualityTest = NotNull | AcceptedValues

MART_TESTS = (
    NotNull("mart_trade_combined", "trade_year"),
    NotNull("mart_trade_combined", "trade_flow_code"),
    AcceptedValues("mart_trade_combined", "trade_flow_code", tuple(FLOW_LABELS)),
    NotNull("mart_trade_combined", "value_usd"),
    NotNull("mart_top_exporters", "country_name"),
    NotNull("mart_top_exporters", "total_export_value_usd"),
    NotNull("mart_price_trends", "trade_year"),
    NotNull("mart_price_trends", "commodity_name"),
)

# Columns reported alongside a failing row's USD value to help trace it back to its source.
_TRACE_COLUMNS = {
    "trade_year": "bigint",
    "commodity_name": "string",
    "country_name": "string",
    "trade_flow_label": "string",
}


@dataclass(frozen=True)
class QualityReport:
    """Failing row counts for each test that was run."""

    failures: Mapping[QualityTest, int]

    @property
    def failed(self) -> list[QualityTest]:
        """The tests with failing rows."""
        return [test for test, count in self.failures.items() if count]

    @property
    def passed(self) -> bool:
        """Whether all tests passed."""
        return not self.failed

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per test."""
        return create_report_df(
            spark,
            [
                (t.model, t.column, t.name, count, "fail" if count else "pass")
                for t, count in self.failures.items()
            ],
            "model string, column_name string, test_name string, failures bigint, status string",
        )


def run_tests(
    models: Mapping[str, DataFrame], tests: Sequence[QualityTest] = MART_TESTS
) -> QualityReport:
    """Run all tests without stopping on failure, scanning each model once."""

    def count_failures(model: str) -> DataFrame:
        count_exprs = [
            F.struct(
                F.lit(index).alias("test_no"),
                count_mart_rows(models[model], test.broken()).alias("failures"),
            )
            for index, test in enumerate(tests)
            if test.model == model
        ]
        failing_df = models[model].where(
            _fails_any_test([test for test in tests if test.model == model])
        )
        return failing_df.agg(F.array(count_exprs).alias("counts")).select(
            F.inline("counts")
        )

    failure_counts = (
        dict(stack(map(count_failures, _get_tested_models(tests))).collect())
        if tests
        else {}
    )
    report = QualityReport(
        {test: failure_counts[index] for index, test in enumerate(tests)}
    )
    for test in report.failed:
        log.warning(
            "%s.%s: %d rows fail %s",
            test.model,
            test.column,
            report.failures[test],
            test.name,
        )
    return report


def failing_rows(
    models: Mapping[str, DataFrame], tests: Sequence[QualityTest] = MART_TESTS
) -> DataFrame:
    """Return each failing row once per test that it fails, scanning each model once."""
    return stack(
        _get_model_failing_rows(
            model, models[model], [test for test in tests if test.model == model]
        )
        for model in _get_tested_models(tests)
    )


def _get_tested_models(tests: Sequence[QualityTest]) -> list[str]:
    return list(dict.fromkeys(test.model for test in tests))


def _fails_any_test(tests: Sequence[QualityTest]) -> Column:
    """Match rows that fail any test. Predicate pushdown uses Parquet statistics to skip most of a valid table."""
    return reduce(or_, (test.broken() for test in tests))


def _get_model_failing_rows(
    model: str, df: DataFrame, tests: Sequence[QualityTest]
) -> DataFrame:
    def get_column_or_null(name: str | None, data_type: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast(data_type)

    failure_structs = [
        F.when(
            test.broken(),
            F.struct(
                F.lit(test.column).alias("column_name"),
                F.lit(test.name).alias("test_name"),
            ),
        )
        for test in tests
    ]
    failing_df = df.where(_fails_any_test(tests))
    if "row_count" in df.columns:
        repartitioned_df = failing_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism
        )
        failing_df = repartitioned_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), copies(df)))
        )
    return failing_df.select(
        F.lit(model).alias("model"),
        F.inline(F.array_compact(F.array(failure_structs))),
        *[
            get_column_or_null(name, data_type).alias(name)
            for name, data_type in _TRACE_COLUMNS.items()
        ],
        get_column_or_null(VALUE_COLUMNS.get(model), "double").alias("value_usd"),
    )
