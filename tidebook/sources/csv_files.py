"""Read CSV files with per-file headers, keeping every field as a string.

The readers return one row per record, including headers and malformed records, so that a single pass serves both
the load and its report:

    file           the record's source file
    accepted       whether the layout accepts that file's header
    header_fields  the number of fields in that header, 0 if there is none
    is_header      true for exactly one row per file, even if the file contains only blank lines
    record         the raw record text
    record_fields  the number of fields in the record
    row            a struct of the layout's raw columns
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions import csv_text
from tidebook.functions.columns import evaluate_once
from tidebook.operators.combine import stack
from tidebook.session import create_report_df
from tidebook.sources import folders, large_csv
from tidebook.sources.layouts import Layout

# Files up to this size are parsed by a single task, without a shuffle. Larger files are split across tasks.
# Both code paths produce the same records.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024


def read_records(
    spark: SparkSession,
    paths: str | list[str],
    layout: Layout,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    store: large_csv.Materializer = folders.materialize,
) -> DataFrame:
    """Read records from the given CSV files or folder. Zero-byte files produce no rows.

    `store` materializes intermediate results for large files; these must remain available while the records are read.
    """
    small_files = spark.read.text(paths, wholetext=True).where(
        F.col("_metadata.file_size") <= whole_file_bytes
    )
    records = parse_files(
        small_files.select(_decode_file_name("_metadata.file_path"), "value").toDF(
            "file", "content"
        ),
        layout,
    )
    if large_paths := folders.find_files_larger_than(spark, paths, whole_file_bytes):
        return records.unionByName(
            _parse_large_files(
                *large_csv.read_records_and_headers(spark, large_paths, store), layout
            )
        )
    return records


def refused_files(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Return each `file` that fails header validation, along with what is `missing`."""
    invalid_headers = (
        read_records(spark, path, layout)
        .where("is_header AND NOT accepted")
        .select("file", "record")
    )
    empty_files = create_report_df(
        spark, zip(folders.find_empty_files(spark, path)), "file string"
    )
    missing = F.array_join(layout.missing(_parse_header(F.col("record"))), ", ")
    return stack([invalid_headers, empty_files]).select(
        "file", missing.alias("missing")
    )


def parse_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse a DataFrame with `file` and `content` columns into CSV records."""
    content = F.col("content")
    with_metadata = _with_header_metadata(files, csv_text.first_record(content), layout)
    records = with_metadata.select(
        "*", F.posexplode_outer(csv_text.records(content)).alias("place", "record")
    )
    return _with_fields(
        records.withColumn("is_header", F.coalesce("place", F.lit(0)) == 0)
    )


def has_extra_fields() -> Column:
    """Return true for records with more fields than their header, even if the extra fields are empty."""
    return F.col("record_fields") > F.col("header_fields")


def is_loadable() -> Column:
    """Return true for data records with an accepted header and no extra fields. Short records are null-padded."""
    return F.col("accepted") & ~F.col("is_header") & ~has_extra_fields()


def select_loadable_rows(records: DataFrame) -> DataFrame:
    """Filter to loadable records and select their raw columns."""
    return (
        records.where(is_loadable())
        .select(evaluate_once(F.col("row")).alias("row"))
        .select("row.*")
    )


def _decode_file_name(path_col: str) -> Column:
    """Extract and decode the file name from the percent-encoded path reported by a scan."""
    return F.url_decode(
        F.replace(F.substring_index(path_col, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def _parse_header(header_record: Column) -> Column:
    return F.coalesce(
        F.transform(csv_text.fields(header_record), csv_text.unquote), F.array()
    )


def _parse_large_files(
    records: DataFrame, headers: DataFrame, layout: Layout
) -> DataFrame:
    metadata = _with_header_metadata(headers, F.col("header"), layout).withColumn(
        "name", _decode_file_name("file")
    )
    return _with_fields(
        records.join(metadata, "file").withColumn("file", F.col("name"))
    )


def _with_header_metadata(
    files: DataFrame, header_record: Column, layout: Layout
) -> DataFrame:
    """Add the header's validation result, field count and column positions, computed once per file."""
    header = F.col("header")
    header_names = _parse_header(header)
    positions = [
        (position - 1).cast("int").alias(column)
        for column, position in layout.positions(header).items()
    ]
    metadata = {
        "accepted": layout.accepts(header),
        "header_fields": F.size(header),
        "positions": F.struct(positions),
    }
    return (
        files.withColumn("header", header_record)
        .withColumn("header", header_names)
        .withColumns(metadata)
        .drop("header")
    )


def _with_fields(records: DataFrame) -> DataFrame:
    columns = records.schema["positions"].dataType.names
    tokenized = records.withColumn(
        "fields", evaluate_once(csv_text.fields(F.col("record")))
    )
    parsed = tokenized.withColumns(
        {
            name: csv_text.unquote(F.get("fields", F.col("positions")[name]))
            for name in columns
        }
    )
    return parsed.select(
        "file",
        "accepted",
        "header_fields",
        "is_header",
        "record",
        F.coalesce(F.array_size("fields"), F.lit(0)).alias("record_fields"),
        F.struct([csv_text.null_if_missing(name) for name in columns]).alias("row"),
    )
