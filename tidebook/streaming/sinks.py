"""Parquet sinks that support incremental micro-batch writes and tolerate batch replays.

Each write goes to a new subfolder, which becomes visible to readers only once its success marker exists.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidebook.operators.ranking import max_row_per_key
from tidebook.sources.folders import list_completed_writes, write_with_success_marker

_WHOLE, _CHANGES = "whole", "changes"


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table under `folder` that tracks committed batch IDs for exactly-once writes."""

    spark: SparkSession
    folder: str
    schema: str

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. Spark may replay the last batch after a restart."""
        return bool(
            list_completed_writes(self.spark, self.folder, prefix=f"{batch_id:010d}-")
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. The caller must check that it is not already committed."""
        df = df.select(StructType.fromDDL(self.schema).names)
        write_with_success_marker(
            df, f"{self.folder}/{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return _read_parts(
            self.spark,
            self.folder,
            self.schema,
            list_completed_writes(self.spark, self.folder),
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read Parquet table under `folder` that keeps the row with the highest `precedence` per `key`.

    Parquet cannot be updated in place, and the cost of a full rewrite per batch would grow with the table.
    Instead, each batch is written as a delta, readers deduplicate by key, and the table is compacted after
    `fold_after` batches. Upserts are idempotent, so retries are safe.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    precedence: Sequence[str]
    fold_after: int = 24

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys, and update existing keys where the incoming row has higher precedence."""
        df = df.select(StructType.fromDDL(self.schema).names)
        part_type = _CHANGES
        parts = self._parts()
        if len(parts) >= self.fold_after:
            existing_df = _read_parts(self.spark, self.folder, self.schema, parts)
            df = max_row_per_key(existing_df.unionByName(df), self.key, self.precedence)
            part_type = _WHOLE
        next_version = int(parts[-1].partition("-")[0]) + 1 if parts else 1
        write_with_success_marker(
            df, f"{self.folder}/{next_version:010d}-{uuid.uuid4().hex[:8]}-{part_type}"
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return max_row_per_key(
            _read_parts(self.spark, self.folder, self.schema, self._parts()),
            self.key,
            self.precedence,
        )

    def is_stored(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._parts())

    def _parts(self) -> list[str]:
        """Return the folder names of the latest compacted snapshot, if any, and all subsequent deltas."""
        names = list_completed_writes(self.spark, self.folder)
        return names[
            max(
                (index for index, name in enumerate(names) if name.endswith(_WHOLE)),
                default=0,
            ) :
        ]


def _read_parts(
    spark: SparkSession, folder: str, schema: str, parts: Sequence[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{folder}/{name}" for name in parts])
