"""Ingest and stage value files as they land in a folder."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidebook.functions.columns import evaluate_once
from tidebook.models import staging
from tidebook.schema import STAGED_VALUE
from tidebook.session import create_report_df
from tidebook.sources import csv_files, folders, layouts
from tidebook.streaming.job import UNBOUNDED_MAX_AGE, StreamJob
from tidebook.streaming.sinks import AppendTable

log = logging.getLogger(__name__)

REFUSED_FILE = "refused_file"
TOO_LONG = "too_long"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_QUARANTINE_SCHEMA = "outcome string, file string, record string"


class ValueFileIngestJob(StreamJob):
    """Ingest and stage each CSV file that lands in the source folder exactly once.

    The stream only discovers new file paths, up to `files_per_batch` per micro-batch. The files are read with the
    batch reader, so very large files are still split across tasks.
    """

    def read(self) -> DataFrame:
        return (
            self._table()
            .read()
            .where(F.col("outcome") == staging.KEPT)
            .select(STAGED_VALUE.names)
        )

    def set_aside(self) -> DataFrame:
        """Return `outcome`, `file` and `record` for rejected files and records with extra fields or unparseable numbers."""
        quarantine_df = (
            self._table()
            .read()
            .where(F.col("outcome") != staging.KEPT)
            .drop(*STAGED_VALUE.names)
        )
        empty_file_rows = [
            (REFUSED_FILE, name, None)
            for name in folders.find_empty_files(self.spark, self.source)
        ]
        return quarantine_df.unionByName(
            create_report_df(self.spark, empty_file_rows, _QUARANTINE_SCHEMA)
        )

    def _writer(self) -> DataStreamWriter:
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files_df = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=UNBOUNDED_MAX_AGE
        ).load(self.source)
        return files_df.select("path").writeStream.foreachBatch(self._append)

    def _append(self, files_df: DataFrame, batch_id: int) -> None:
        """Append staged and quarantined rows in a single write to keep them consistent."""
        # Deduplicate paths: Spark lists a batch's files more than once if any file name contains a glob character.
        paths = sorted({folders.escape_glob(path) for (path,) in files_df.collect()})
        if not paths or self._table().has_batch(batch_id):
            return
        observation = Observation()
        rejected_files = F.collect_list(
            F.when(F.col("outcome") == REFUSED_FILE, F.col("file"))
        )
        with folders.workspace() as materialize:
            classified_df = _classify_records(
                csv_files.read_records(
                    self.spark, paths, layouts.TRADE_LAYOUT, store=materialize
                )
            )
            self._table().append(
                classified_df.observe(
                    observation, rejected_files.alias("refused_files")
                ),
                batch_id,
            )
        log.info("batch %d: read %d files", batch_id, len(paths))
        for name in observation.get["refused_files"]:
            log.warning(
                "batch %d: refused %s, which has no usable header", batch_id, name
            )

    def _table(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.folder}/records",
            f"{STAGED_VALUE.toDDL()}, {_QUARANTINE_SCHEMA}",
        )


def _classify_records(records_df: DataFrame) -> DataFrame:
    outcome = (
        F.when(csv_files.is_loadable(), F.expr(staging.OUTCOME_EXPR))
        .when(F.col("accepted") & csv_files.has_extra_fields(), TOO_LONG)
        .when(~F.col("accepted") & F.col("is_header"), REFUSED_FILE)
    )
    quarantine_columns = [
        F.when(F.col("outcome") != staging.KEPT, F.col(name)).alias(name)
        for name in ("file", "record")
    ]
    return (
        staging.with_parsed_numbers(records_df.select("*", "row.*"))
        .withColumn("outcome", evaluate_once(outcome))
        .where(
            F.col("outcome").isin(
                staging.KEPT, *staging.UNPARSEABLE_OUTCOMES, TOO_LONG, REFUSED_FILE
            )
        )
        .select(*map(F.expr, staging.VALUES.columns), "outcome", *quarantine_columns)
    )
