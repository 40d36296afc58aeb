"""Load the CSV files of a release into the raw tables, overwriting their contents."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidebook.session import create_report_df, run_concurrently
from tidebook.sources import csv_files, folders
from tidebook.sources.layouts import EXTRACTS, Extract
from tidebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Load metrics for one raw table.

    Attributes:
        refused_files: Names of the files rejected for a missing or invalid header. None of their records were loaded.
        records_skipped: Number of records in loaded files that have more fields than the header.
        rows_loaded: Row count of the table after the load.
    """

    table_name: str
    files_loaded: int
    refused_files: tuple[str, ...]
    records_skipped: int
    rows_before: int
    rows_loaded: int


def summary(spark: SparkSession, reports: Iterable[LoadReport]) -> DataFrame:
    """Return one row of load metrics per table."""
    return create_report_df(
        spark,
        [
            (
                r.table_name,
                r.files_loaded,
                len(r.refused_files),
                r.records_skipped,
                r.rows_before,
                r.rows_loaded,
            )
            for r in reports
        ],
        "table_name string, files_loaded bigint, files_refused bigint, records_skipped bigint, "
        "rows_before bigint, rows_loaded bigint",
    )


def all_loads_succeeded(reports: Iterable[LoadReport]) -> bool:
    """Return whether every table loaded at least one file. A table with no loaded files is left empty."""
    return all(report.files_loaded for report in reports)


def extract_path(spark: SparkSession, release: str, extract: Extract) -> str:
    """Resolve the path of an extract's directory or file within a release."""
    candidates = [f"{release}/{extract.name}", f"{release}/{extract.file_name}"]
    for path in candidates:
        if folders.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"The release has neither {candidates[0]} nor {candidates[1]}."
    )


def read_extract(spark: SparkSession, release: str, extract: Extract) -> DataFrame:
    """Read the loadable rows of an extract without writing them to the warehouse."""
    return csv_files.select_loadable_rows(
        csv_files.read_records(
            spark, extract_path(spark, release, extract), extract.layout
        )
    )


def load_extract(
    warehouse: Warehouse, release: str, extract: Extract, label: str = ""
) -> LoadReport:
    """Overwrite one raw table and return its load metrics, including the resulting row count.

    File and skipped-record counts are observed during the write. Apart from those counts, only the names of rejected
    files are collected to the driver, and they are a subset of the file listing that Spark already holds.
    """
    spark = warehouse.spark
    table = warehouse.raw(extract.table)
    path = extract_path(spark, release, extract)
    rows_before = table.read().count() if table.attach() else 0

    is_accepted = F.col("accepted")
    is_header = F.col("is_header")
    observation = Observation()
    records_df = csv_files.read_records(spark, path, extract.layout).observe(
        observation,
        F.count_if(is_header & is_accepted).alias("files_loaded"),
        F.collect_list(F.when(is_header & ~is_accepted, F.col("file"))).alias(
            "refused_files"
        ),
        F.count_if(is_accepted & csv_files.has_extra_fields()).alias("records_skipped"),
    )
    table.replace(csv_files.select_loadable_rows(records_df), label)

    metrics = observation.get
    empty_files = folders.find_empty_files(
        spark, path, filled=metrics["files_loaded"] + len(metrics["refused_files"])
    )
    report = LoadReport(
        table_name=table.name,
        files_loaded=metrics["files_loaded"],
        refused_files=tuple(sorted({*metrics["refused_files"], *empty_files})),
        records_skipped=metrics["records_skipped"],
        rows_before=rows_before,
        rows_loaded=table.read().count(),
    )
    for name in report.refused_files:
        log.warning("%s: refused %s, which has no usable header", table.name, name)
    if not report.files_loaded:
        log.error("%s: no file could be loaded, so the table is now empty", table.name)
    log.info(
        "%s: %d rows stored, %d records skipped",
        table.name,
        report.rows_loaded,
        report.records_skipped,
    )
    return report


def load_release(
    warehouse: Warehouse, release: str, label: str = ""
) -> list[LoadReport]:
    """Load the value, quantity, commodity and country extracts. Nothing is overwritten if any extract is missing.

    Tables already written under the same `label` are skipped and get no report. Empty tables are always reloaded,
    so that a retry cannot mask an earlier failure.
    """
    for extract in EXTRACTS:
        extract_path(warehouse.spark, release, extract)
    tables = {extract: warehouse.raw(extract.table) for extract in EXTRACTS}
    pending = [
        extract
        for extract, table in tables.items()
        if not table.resume(label) or table.read().isEmpty()
    ]
    return run_concurrently(
        warehouse.spark,
        lambda extract: load_extract(warehouse, release, extract, label),
        pending,
    )
