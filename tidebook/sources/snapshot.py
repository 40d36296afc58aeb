"""Read a snapshot: a folder with one Parquet table per job input.

A snapshot contains the latest load (the four raw tables), the publisher's next release (`value_files`,
`quantity_files`, `commodity_files` and `country_files`, one CSV file per row), the corrections issued between
releases (`trade_revisions`), and users' SQL statements and questions (`sql_requests`, `plain_questions`).
Snapshots are read-only; jobs that write tables use a sandbox.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidebook import schema
from tidebook.session import run_concurrently
from tidebook.sources import archive, csv_files, folders
from tidebook.sources.layouts import EXTRACTS, Extract
from tidebook.sources.raw import RawTables
from tidebook.sources.warehouse import Warehouse

SCHEMAS = {
    **schema.RAW_TABLES,
    **{f"{extract.name}_files": schema.FILE_ARCHIVE for extract in EXTRACTS},
    "trade_revisions": schema.REVISIONS,
    "sql_requests": schema.SQL_REQUESTS,
    "plain_questions": schema.PLAIN_QUESTIONS,
}


@dataclass(frozen=True)
class Snapshot:
    """A set of input tables stored at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def feed(self, name: str) -> str:
        """Return a glob pattern for reading the table as a streaming source.

        Streaming file sources require a folder or a glob, and a table may be a single file.
        """
        return f"{self.folder}/{{{name}}}.parquet"

    def raw_tables(self) -> RawTables:
        """Read the raw tables from the latest load."""
        return RawTables.read(self.table)

    def files(self, extract: Extract) -> DataFrame:
        """Read the archived files for one extract of the next release."""
        return self.table(f"{extract.name}_files")

    def records(self, extract: Extract) -> DataFrame:
        """Parse an extract's CSV records directly from the archive; `file` holds the file id."""
        return csv_files.parse_files(
            self.files(extract).withColumnRenamed("file_id", "file"), extract.layout
        )

    def sandbox(self, *raw_tables: str, copy: bool = False) -> Warehouse:
        """Create a sandbox warehouse seeded with the named raw tables, referenced in place unless `copy` is set."""
        warehouse = Warehouse.sandbox(self.spark)
        if copy:
            run_concurrently(
                self.spark,
                lambda name: warehouse.raw(name).replace(self.table(name)),
                raw_tables,
            )
        else:
            for name in raw_tables:
                warehouse.raw(name).point_at(self.path(name))
        return warehouse

    @contextmanager
    def release(self, *extracts: Extract) -> Iterator[str]:
        """Unpack the given extracts of the next release into a temporary folder of CSV files and yield its path."""
        with folders.temporary_folder(self.spark, "release") as folder:
            run_concurrently(
                self.spark,
                lambda extract: archive.unpack(
                    self.files(extract), f"{folder}/{extract.name}"
                ),
                extracts,
            )
            yield folder
