"""Ingestion quality reports: release file audits, raw column profiles and rows dropped in staging."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.models import staging
from tidebook.operators.combine import stack
from tidebook.session import create_report_df
from tidebook.sources.csv_files import has_extra_fields
from tidebook.sources.folders import materialize
from tidebook.sources.tables import Table


def _count_occurrences(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))


def audit_files(records: Mapping[str, DataFrame], quarantine: Table) -> DataFrame:
    """Report per file what a load would reject, skip or pad, and write records with extra fields to `quarantine`.

    `records` maps each source name to its CSV records. They are parsed in a single pass, which retains the raw text
    and per-file occurrence count of records with extra fields, and only counts the rest.
    """
    file_cols = ["source_table", "file", "accepted", "header_fields"]
    audit_df = materialize(
        stack(
            df.withColumn("source_table", F.lit(source)).drop("row")
            for source, df in records.items()
        )
        .groupBy(
            *file_cols,
            "is_header",
            "record_fields",
            F.when(has_extra_fields(), F.col("record")).alias("record")
        )
        .agg(F.count("*").alias("occurrences"))
    )
    quarantine.replace(audit_df.where(has_extra_fields()).drop("is_header"))
    field_count_diff = F.when(
        ~F.col("is_header"), F.col("record_fields") - F.col("header_fields")
    )
    return audit_df.groupBy(file_cols).agg(
        _count_occurrences(field_count_diff > 0).alias("long_records"),
        _count_occurrences(field_count_diff < 0).alias("short_records"),
        _count_occurrences(field_count_diff == 0).alias("full_records"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string column: null, distinct and space-padded counts, maximum length and most frequent value.

    Each table is scanned once. Values are pre-aggregated before the shuffle, so frequent values do not cause skew.
    """
    column_key = ["table_no", "column_no"]
    unpivoted_df = stack(
        df.select(F.lit(table_index), F.posexplode(F.array(df.columns))).toDF(
            *column_key, "text"
        )
        for table_index, df in enumerate(tables.values())
    )
    value_counts_df = unpivoted_df.groupBy(*column_key, "text").agg(
        F.count("*").alias("occurrences")
    )
    # Map table and column indexes to names. These rows also ensure that columns of empty tables are reported.
    column_metadata_df = create_report_df(
        unpivoted_df.sparkSession,
        [
            (table_index, column_index, table, column, 0)
            for table_index, table in enumerate(tables)
            for column_index, column in enumerate(tables[table].columns)
        ],
        "table_no int, column_no int, table_name string, column_name string, occurrences bigint",
    )
    value = F.col("text")
    most_frequent = F.min(
        F.when(
            value.isNotNull(), F.struct((-F.col("occurrences")).alias("rarity"), value)
        )
    )
    return (
        stack([value_counts_df, column_metadata_df])
        .groupBy(column_key)
        .agg(
            F.max("table_name").alias("table_name"),
            F.max("column_name").alias("column_name"),
            F.sum("occurrences").alias("row_count"),
            _count_occurrences(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            _count_occurrences(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["text"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
        .drop(*column_key)
    )


def audit_staging(datasets: Mapping[str, DataFrame], quarantine: Table) -> DataFrame:
    """Count raw rows by dataset, reporter and staging outcome, and write the dropped rows to `quarantine`."""
    outcomes_df = stack(
        staging.with_outcome(df).withColumn("dataset", F.lit(name))
        for name, df in datasets.items()
    )
    quarantine.replace(outcomes_df.where(F.col("outcome") != staging.KEPT))
    return outcomes_df.groupBy("dataset", "country_un_code", "outcome").agg(
        F.count("*").alias("row_count")
    )
