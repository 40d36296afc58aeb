"""Helpers for any file system that Spark can read, and scratch space shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tidebook.session import JOB_SETTINGS, default_settings

# Parquet row groups are not splittable. One of this size holds about two million raw trade records.
_ROW_GROUP_BYTES = 16 * 1024 * 1024
# For steps that buffer scanned rows in memory, where they take up many times their on-disk size.
SMALL_PARTITION_SETTINGS = {"spark.sql.files.maxPartitionBytes": str(_ROW_GROUP_BYTES)}

# Shuffle files are not reused once a result is materialized. By default they remain until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Scratch folders created while computing the current iteration of a loop.
_iteration_folders: ContextVar[list[str]] = ContextVar("made_for_pass")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_files(spark: SparkSession, path: str) -> set[str]:
    """Return the percent-encoded paths that Spark lists for a file or folder."""
    return set(
        _join_java_array(
            spark, spark.read.format("binaryFile").load(path)._jdf.inputFiles()
        ).split(", ")
    ) - {""}


def find_files_larger_than(
    spark: SparkSession, paths: str | list[str], size_bytes: int
) -> set[str]:
    """Return the paths of files larger than `size_bytes`, without opening any file."""
    files = (
        spark.read.format("binaryFile")
        .load(paths)
        .where(f"_metadata.file_size > {size_bytes}")
    )
    return {path for (path,) in files.select("_metadata.file_path").collect()}


def find_empty_files(
    spark: SparkSession, folder: str, filled: int | None = None
) -> list[str]:
    """Return the names of the folder's zero-byte files, which Spark's readers silently skip.

    `filled` is the number of non-empty files, if known. If it matches the number of listed files, no Spark job runs.
    """
    paths = list_files(spark, folder)
    empty_files = (
        ()
        if len(paths) == filled
        else set(map(_decode_file_name, paths))
        - set(map(_decode_file_name, find_files_larger_than(spark, folder, 0)))
    )
    return sorted(empty_files)


def _decode_file_name(encoded_path: str) -> str:
    return unquote(encoded_path.rpartition("/")[2])


def _join_java_array(spark: SparkSession, array: JavaObject) -> str:
    """Join a Java array into a comma-separated string in the JVM, avoiding one Py4J call per element."""
    return (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .stringOf(array)
        .removeprefix("Array(")
        .removesuffix(")")
    )


def get_compression_codec(spark: SparkSession) -> str:
    """Return the Parquet compression codec set on the session, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def write_with_success_marker(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write Parquet files to a new folder with a `_SUCCESS` marker, regardless of the cluster's default."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
    with default_settings(rows.sparkSession):
        writer.parquet(
            folder,
            partitionBy=partition_by,
            compression=get_compression_codec(rows.sparkSession),
        )


def list_completed_writes(
    spark: SparkSession, folder: str, prefix: str = ""
) -> list[str]:
    """Return the sorted names of the subfolders that `write_with_success_marker` finished writing."""
    fs, marker_glob = _get_fs_and_path(spark, f"{folder}/{prefix}*/_SUCCESS")
    return sorted(
        re.findall(
            r"/([^/]+)/_SUCCESS\b", _join_java_array(spark, fs.globStatus(marker_glob))
        )
    )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidebook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    fs, hadoop_path = _get_fs_and_path(
        spark, f"{_get_scratch_root(spark)}/tidebook-{purpose}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    folder = fs.makeQualified(hadoop_path).toString()
    _iteration_folders.get([]).append(folder)
    return folder


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        _remove_scratch(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, avoids recomputation on repeated reads, and
    gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` variant whose intermediate results are deleted when the context exits."""
    with ExitStack() as exit_stack:
        yield lambda rows: _write_and_read_back(
            rows, exit_stack.enter_context(temporary_folder(rows.sparkSession, "rows"))
        )


class IterativeMaterializer:
    """Materialize each iteration of a loop, then delete the previous iteration's output."""

    def __init__(self) -> None:
        self._latest: list[str] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration, which may depend on the previous one."""
        return self.run(rows.sparkSession, lambda: rows)

    def run(self, spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
        """Materialize the result of `step` as the next iteration, also deleting the step's intermediate results."""
        folder = create_scratch_folder(spark, "pass")
        stale_folders = self._latest[:]
        context = copy_context()
        context.run(_iteration_folders.set, stale_folders)
        materialized = _write_and_read_back(context.run(step), folder)
        for stale_folder in stale_folders:
            _remove_scratch(spark, stale_folder)
        self._latest = [folder]
        return materialized


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    with default_settings(rows.sparkSession, JOB_SETTINGS | _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
