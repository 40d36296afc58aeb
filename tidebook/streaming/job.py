"""Base classes for streaming jobs, with a common run interface and one folder per job for its checkpoint and tables."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidebook.schema import REVISIONS
from tidebook.session import JOB_SETTINGS, default_settings
from tidebook.sources.folders import list_completed_writes, write_with_success_marker

FILES_PER_BATCH = 10_000

# By default, Spark ignores a newly arrived file whose timestamp is over a week older than the latest file's.
UNBOUNDED_MAX_AGE = "36500d"

# There is no watermark, so state is never evicted. RocksDB keeps it on disk and checkpoints only the changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that stream from the `source` folder into a table under `folder`.

    All progress is stored under `folder`, which must be on storage shared by the executors. A new job using the
    same folder resumes from the checkpoint without losing or duplicating data.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.spark = spark
        self.source = source
        self.folder = folder
        self.files_per_batch = files_per_batch

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute'. If omitted, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._writer()
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with default_settings(self.spark, JOB_SETTINGS | _STATE_STORE_SETTINGS):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input, then return the output table."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink configured."""


class RevisionJob(StreamJob):
    """Base class for jobs that stream revisions from a folder of Parquet files."""

    def _revisions(self) -> DataFrame:
        reader = self.spark.readStream.schema(REVISIONS).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.option("maxFileAge", UNBOUNDED_MAX_AGE).parquet(self.source)


class LoadedValuesJob(RevisionJob):
    """Base class for jobs that use the loaded `raw_values` as the baseline for revisions."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        raw_values: DataFrame,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        super().__init__(spark, source, folder, files_per_batch)
        self.raw_values = raw_values

    def _stored_once(self, name: str, df: DataFrame) -> DataFrame:
        """Rows derived from the loaded values, computed at the first call and kept with a partition per year."""
        folder = f"{self.folder}/{name}"
        if not list_completed_writes(self.spark, folder):
            write_with_success_marker(
                df.hint("rebalance", "trade_year"),
                f"{folder}/{uuid.uuid4().hex}",
                "trade_year",
            )
        with default_settings(self.spark):
            return self.spark.read.schema(df.schema).parquet(
                f"{folder}/{list_completed_writes(self.spark, folder)[0]}"
            )
