"""Unpack a table of archived files, one file per row, into a folder."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.sources import folders

_MAX_NAME_LENGTH = 100


def unpack(archive: DataFrame, folder: str) -> None:
    """Write each row's `content` to a separate file, byte for byte, on the executors.

    Archived names may be duplicated or unsafe, so each file is named with its id and a sanitized name. Files are
    written to a hidden temporary path and then renamed, so streams never see partial files and task retries are
    idempotent.
    """
    uri = quote(
        folders.qualify_path(archive.sparkSession, folder).replace(
            "s3a://", "s3://", 1
        ),
        safe=":/@",
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    folders.make_dirs(archive.sparkSession, folder)
    stem = F.regexp_replace(
        F.regexp_replace("file_name", r"\.csv\z", ""), r"[^\w-]", "_"
    )
    name = F.format_string(f"%d_%.{_MAX_NAME_LENGTH}s.csv", "file_id", stem)
    written = archive.select(name.alias("name"), "content").mapInArrow(
        write_files, "name string"
    )
    written.write.format("noop").mode("append").save()


def file_id(file_name_col: str) -> Column:
    """Extract the archive file id from a column of unpacked file names."""
    return F.substring_index(file_name_col, "_", 1).cast("bigint").alias("file_id")
