"""Data dictionary with the description, tests and completeness of each mart column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.columns import count_mart_rows
from tidebook.models import descriptions
from tidebook.operators.combine import stack
from tidebook.quality.rules import MART_TESTS, QualityTest


def build_data_dictionary(
    marts: Mapping[str, DataFrame], tests: Sequence[QualityTest] = MART_TESTS
) -> DataFrame:
    """Return one row of metadata and counts per mart column, scanning each mart once."""

    def describe_column(model: str, column: str, data_type: str) -> Column:
        test_names = [
            test.name for test in tests if (test.model, test.column) == (model, column)
        ]
        metadata = {
            "model": model,
            "built_from": ", ".join(descriptions.MODEL_LINEAGE[model]),
            "column_name": column,
            "data_type": data_type,
            "description": descriptions.COLUMN_DESCRIPTIONS[column],
            "tests": ", ".join(test_names),
        }
        return F.struct(
            *[F.lit(value).alias(name) for name, value in metadata.items()],
            count_mart_rows(marts[model], F.lit(True)).alias("row_count"),
            count_mart_rows(marts[model], F.isnull(column)).alias("null_count"),
        )

    def describe_model(model: str, df: DataFrame) -> DataFrame:
        entries = F.array(
            [describe_column(model, *column) for column in df.drop("row_count").dtypes]
        )
        return df.agg(entries.alias("entries")).select(F.inline("entries"))

    return stack(describe_model(model, df) for model, df in marts.items())
