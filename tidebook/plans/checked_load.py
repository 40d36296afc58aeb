"""A fail-fast load that stops at the first table with an invalid file instead of skipping the file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.plans.load import LoadReport, extract_path, load_extract
from tidebook.sources import csv_files, folders
from tidebook.sources.layouts import EXTRACTS, Extract
from tidebook.sources.warehouse import Warehouse


class RejectedReleaseError(ValueError):
    """Raised when an extract cannot be fully loaded. `bad_files` lists each invalid `file` and what is `missing`."""

    def __init__(self, message: str, extract: Extract, bad_files: DataFrame):
        super().__init__(message)
        self.extract = extract
        self.bad_files = bad_files


def validate_and_load(warehouse: Warehouse, release: str) -> list[LoadReport]:
    """Load the value, quantity, commodity and country extracts in order, validating each one's file headers first.

    Raises `RejectedReleaseError` at the first extract with an invalid file or no files. Its table and the remaining
    tables are left unchanged, and the `refused_files` table lists the files to fix.
    """
    reports = []
    for extract in EXTRACTS:
        _check(warehouse, extract_path(warehouse.spark, release, extract), extract)
        reports.append(load_extract(warehouse, release, extract))
    return reports


def _check(warehouse: Warehouse, path: str, extract: Extract) -> None:
    rejected_files = csv_files.refused_files(warehouse.spark, path, extract.layout)
    bad_files = warehouse.raw("refused_files").replace(rejected_files).read()
    if first_error := bad_files.agg(F.min(F.struct("file", "missing"))).first()[0]:
        message = f"{extract.table}: {first_error.file} lacks {first_error.missing} (unusable files: {bad_files.count()})."
        raise RejectedReleaseError(message, extract, bad_files)
    if not folders.list_files(warehouse.spark, path):
        raise RejectedReleaseError(
            f"{extract.table}: the release has no file for it.", extract, bad_files
        )
