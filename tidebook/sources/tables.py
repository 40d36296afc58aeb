"""Versioned catalog tables that are replaced atomically.

Overwriting a Parquet table in place deletes its files first, so a job that fails midway leaves nothing to read.
Instead, data is written to a new version folder before the table location is switched. Readers see either the old
or the new version, and a query can read the table it replaces. Concurrent writes to a table are not supported.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidebook.functions.sql_text import identifier, string_literal
from tidebook.session import default_settings
from tidebook.sources import folders

YEAR = "trade_year"


@dataclass(frozen=True)
class Table:
    """A Parquet table in the session catalog, with its versions stored under `folder`.

    Attributes:
        schema: The schema to enforce. If omitted, the table uses the schema of the written DataFrame.
        by_year: Partition by `trade_year` to enable partition pruning and `replace_years`. Requires a schema.
    """

    spark: SparkSession
    database: str
    name: str
    folder: str
    schema: StructType | None = None
    by_year: bool = False

    @property
    def full_name(self) -> str:
        """The database-qualified table name as a SQL identifier."""
        return identifier(self.database, self.name)

    def version(self) -> str | None:
        """Return the name of the latest committed version, or None if there is none."""
        return max(folders.list_completed_writes(self.spark, self.folder), default=None)

    def superseded_folders(self) -> list[str]:
        """Return the folders of older versions, which are retained for active readers until an operator expires them."""
        return [
            f"{self.folder}/{name}"
            for name in folders.list_completed_writes(self.spark, self.folder)[:-1]
        ]

    def attach(self) -> bool:
        """Register the stored table in the catalog if needed, and return whether the table exists.

        A session without a persistent metastore starts with an empty catalog and uses this to recover its tables.
        """
        if self.spark.catalog.tableExists(self.full_name):
            return True
        version = self.version()
        if version:
            self.point_at(f"{self.folder}/{version}")
        return version is not None

    def read(self) -> DataFrame:
        """Read the current version, with columns in their declared order."""
        self.attach()
        df = self._stored_rows()
        return df.select(self.schema.names) if self.schema else df

    def replace(
        self, df: DataFrame, label: str = "", arranged: bool = False
    ) -> "Table":
        """Replace all rows. `label` tags the new version so that a restarted job can detect its completed write.

        Set `arranged` to skip the shuffle when the data is already partitioned with few years per task.
        """
        df = self._laid_out(df, arranged)
        next_version = int((self.version() or "0").partition("-")[0]) + 1
        location = f"{self.folder}/{next_version:08d}-{uuid.uuid4().hex[:8]}" + (
            f"-{label}" if label else ""
        )
        with default_settings(
            self.spark, folders.SMALL_PARTITION_SETTINGS if arranged else {}
        ):
            folders.write_with_success_marker(
                df, location, YEAR if self.by_year else None
            )
        self.point_at(location, df.schema)
        return self

    def resume(self, label: str) -> bool:
        """If the latest version is tagged with `label`, point the table at it and return True."""
        version = self.version() if label else None
        if version is None or not version.endswith(f"-{label}"):
            return False
        self.point_at(f"{self.folder}/{version}")
        return True

    def replace_years(
        self, df: DataFrame, years: Collection[int], arranged: bool = False
    ) -> None:
        """Overwrite the given year partitions with the matching rows of `df`, truncating years that have none.

        Other partitions are left untouched. The overwrite is not atomic across partitions, so retry if interrupted.
        """
        if not self.by_year or not self.attach():
            raise ValueError(
                f"{self.full_name} is not a stored table with a partition per year."
            )
        if not years:
            return
        data_columns = [name for name in self.schema.names if name != YEAR]
        observation = Observation()
        output_df = self._laid_out(df.where(F.col(YEAR).isin(*years)), arranged).select(
            *data_columns, YEAR
        )
        with default_settings(
            self.spark, folders.SMALL_PARTITION_SETTINGS if arranged else {}
        ):
            output_df.observe(
                observation, F.collect_set(YEAR).alias("years")
            ).write.insertInto(self.full_name, overwrite=True)
        if missing_years := set(years) - set(observation.get["years"]):
            self._empty_years(missing_years)

    def point_at(self, location: str, schema: StructType | None = None) -> None:
        """Point the table at the Parquet data in `location`, without copying or modifying the files."""
        schema = (
            self.schema or schema or self.spark.read.parquet(location).schema
        ).toNullable()
        location = string_literal(folders.qualify_path(self.spark, location))
        if self.spark.catalog.tableExists(self.full_name):
            if _column_types(self._stored_rows().schema) == _column_types(schema):
                self.spark.sql(f"ALTER TABLE {self.full_name} SET LOCATION {location}")
                return
            if self.spark.catalog.getTable(self.full_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{self.full_name} has other columns, and dropping it would delete its files."
                )
            self.spark.sql(f"DROP TABLE {self.full_name}")
        self._create(schema, location)

    def _stored_rows(self) -> DataFrame:
        with default_settings(self.spark):
            return self.spark.table(self.full_name)

    def _empty_years(self, years: Collection[int]) -> None:
        empty_query = f"SELECT {', '.join('NULL' for name in self.schema.names if name != YEAR)} WHERE false"
        for (year,) in (
            self.read()
            .where(F.col(YEAR).isin(*years))
            .select(YEAR)
            .distinct()
            .collect()
        ):
            self.spark.sql(
                f"INSERT OVERWRITE {self.full_name} PARTITION ({YEAR} = {year}) {empty_query}"
            )

    def _create(self, schema: StructType, location: str) -> None:
        session, partition_clauses = self.spark, ""
        if self.by_year:
            # Discover partitions by file listing instead of the metastore, so that they follow location changes.
            session = self.spark.newSession()
            session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
            codec = string_literal(folders.get_compression_codec(self.spark))
            partition_clauses = f"OPTIONS (partitionOverwriteMode 'dynamic', compression {codec}) PARTITIONED BY ({YEAR})"
        session.sql(
            f"CREATE TABLE {self.full_name} ({schema.toDDL()}) USING parquet {partition_clauses} LOCATION {location}"
        )

    def _laid_out(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Apply the declared schema and rebalance if needed, so small years get one file and large ones are split."""
        if self.schema:
            df = df.select(self.schema.names).to(self.schema)
        return df.hint("rebalance", YEAR) if self.by_year and not arranged else df


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
