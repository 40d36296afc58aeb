"""The three databases that the jobs write to: raw, staging and marts."""

import atexit
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidebook import schema
from tidebook.functions.sql_text import identifier, string_literal
from tidebook.sources import folders
from tidebook.sources.raw import RawTables
from tidebook.sources.tables import Table

DEFAULT_DATABASES = ("trade_raw", "trade_staging", "trade_marts")


@dataclass(frozen=True)
class Warehouse:
    """Three catalog databases stored under `root`. Use `open` or `sandbox` to create an instance."""

    spark: SparkSession
    root: str
    raw_database: str
    staging_database: str
    marts_database: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        raw_database: str = DEFAULT_DATABASES[0],
        staging_database: str = DEFAULT_DATABASES[1],
        marts_database: str = DEFAULT_DATABASES[2],
    ) -> "Warehouse":
        """Open the warehouse under `root`, creating any missing databases."""
        warehouse = cls(
            spark,
            folders.qualify_path(spark, root),
            raw_database,
            staging_database,
            marts_database,
        )
        for database in warehouse.databases:
            location = string_literal(f"{warehouse.root}/{database}")
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {location}"
            )
        return warehouse

    @classmethod
    def sandbox(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space for trial runs. It is dropped when the application exits."""
        prefix = f"sandbox_{uuid.uuid4().hex[:12]}"
        databases = [f"{prefix}_{layer}" for layer in ("raw", "staging", "marts")]

        @atexit.register
        def drop_databases() -> None:
            active_session = SparkSession.getActiveSession()
            if (
                active_session is not None
                and active_session.sparkContext is spark.sparkContext
            ):
                for database in databases:
                    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")

        return cls.open(
            spark, folders.create_scratch_folder(spark, "sandbox"), *databases
        )

    @property
    def databases(self) -> tuple[str, str, str]:
        """The names of the raw, staging and marts databases."""
        return self.raw_database, self.staging_database, self.marts_database

    def attach(self) -> None:
        """Register stored raw tables and marts that are missing from the catalog, so that SQL can query them."""
        for table in (*map(self.raw, schema.RAW_TABLES), *map(self.mart, schema.MARTS)):
            table.attach()

    def raw(self, name: str) -> Table:
        """Return a table in the raw database. The four populated by the load job have only string columns."""
        return self._table(
            self.raw_database, name, schema.RAW_TABLES.get(name), by_year=False
        )

    def staging(
        self, name: str, columns: StructType | None = None, by_year: bool = False
    ) -> Table:
        """Return a table in the staging database, which also holds the staging views."""
        return self._table(self.staging_database, name, columns, by_year)

    def mart(self, name: str) -> Table:
        """A table of the marts database. The large ones have a fixed schema and a partition per year."""
        columns = schema.YEARLY_TABLES.get(name)
        return self._table(
            self.marts_database, name, columns, by_year=columns is not None
        )

    def staging_view(self, name: str) -> DataFrame:
        """Read a published staging view."""
        return self.spark.table(identifier(self.staging_database, name))

    def raw_tables(self) -> RawTables:
        """Read the four stored raw tables."""
        return RawTables.read(lambda name: self.raw(name).read())

    def marts(self) -> dict[str, DataFrame]:
        """Read the three stored marts, keyed by name."""
        return {name: self.mart(name).read() for name in schema.MARTS}

    def _table(
        self, database: str, name: str, columns: StructType | None, by_year: bool
    ) -> Table:
        return Table(
            self.spark,
            database,
            name,
            f"{self.root}/{database}/{name}",
            columns,
            by_year,
        )
