"""Parse WARC files (ISO 28500) into records and hash them, recovering from corrupt data.

Records may be uncompressed or stored one per gzip member. Every byte of a file belongs to exactly one record or
one unreadable byte range, so any change to a file is detected.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidebook.llm.frames import text_of

RECORDS_SCHEMA = (
    "replica string, archive string, offset long, length long, sha256 binary, "
    "state string, record_id string, target_uri string"
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_RECORD_START = re.compile(_VERSION_LINE.pattern + b"|" + _GZIP_MAGIC)
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 14
_RECORDS_PER_BATCH = 10_000


class Record(NamedTuple):
    """A byte range of a file, with the hash of its bytes as stored.

    `state` is `sound`, `corrupt` (the block does not match its WARC-Block-Digest) or `unreadable` (not a record).
    """

    offset: int
    length: int
    sha256: bytes
    state: str
    record_id: str | None = None
    target_uri: str | None = None


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read each replica's `.warc` and `.warc.gz` files as rows of `replica`, `archive` (file name) and `content`.

    A task holds one file at a time, and Spark cannot read files over 2 GB. Pass those to `hash_records` in segments.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    archive = F.col("_metadata.file_name").alias("archive")
    dfs = (
        reader.load(path).select(F.lit(key).alias("replica"), archive, "content")
        for key, path in folders.items()
    )
    return reduce(DataFrame.union, dfs)


def hash_records(files_df: DataFrame) -> DataFrame:
    """Parse rows of `replica`, `archive` and `content` into hashed records with `RECORDS_SCHEMA`.

    An archive may be split across several rows at record boundaries, each with its starting `segment_offset`.
    Null names default to the empty string and null offsets to 0. Null or empty content produces no records.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns, strict=True)
        )
        rows = (
            (replica, archive, segment_offset + record.offset, *record[1:])
            for replica, archive, segment_offset, content in segments
            for record in records(content or b"")
        )
        for chunk in batched(rows, _RECORDS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)

    offset_col = (
        F.coalesce("segment_offset", F.lit(0))
        if "segment_offset" in files_df.columns
        else F.lit(0)
    )
    segments_df = files_df.select(
        text_of("replica"),
        text_of("archive"),
        offset_col,
        F.col("content").cast("binary"),
    )
    return segments_df.toDF("replica", "archive", "start", "content").mapInArrow(
        parse_batches, RECORDS_SCHEMA
    )


def records(content: bytes) -> Iterator[Record]:
    """Yield a file's records and any unreadable byte ranges around them."""
    view = memoryview(content)

    def build_record(start: int, end: int, *metadata: str | None) -> Record:
        return Record(
            start, end - start, hashlib.sha256(view[start:end]).digest(), *metadata
        )

    last_end = pos = 0
    while match := _RECORD_START.search(content, pos):
        start = match.start()
        parsed = (
            _parse_gzip_member(content, start)
            if match[0] == _GZIP_MAGIC
            else _parse_plain_record(content, start)
        )
        if parsed is None:
            pos = start + 1
            continue
        if start > last_end:
            yield build_record(last_end, start, "unreadable")
        yield build_record(start, *parsed)
        last_end = pos = parsed[0]
    if last_end < len(content):
        yield build_record(last_end, len(content), "unreadable")


def _parse_plain_record(
    content: bytes, start: int
) -> tuple[int, str, str | None, str | None] | None:
    """Return the end offset, state, ID and target URI of the record at `start`, or None if malformed or truncated."""
    header_end = content.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if header_end < 0 or not _VERSION_LINE.match(content, start):
        return None
    lines = (
        line.partition(":")
        for line in content[start:header_end].decode(errors="replace").split("\r\n")
    )
    headers = {name.lower(): value.strip() for name, _, value in lines}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        return None
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(length)
    if not content.startswith(_BLANK_LINE, block_end):
        return None
    is_valid = _matches_digest(
        memoryview(content)[block_start:block_end], headers.get("warc-block-digest", "")
    )
    state = "sound" if is_valid else "corrupt"
    return (
        block_end + len(_BLANK_LINE),
        state,
        headers.get("warc-record-id"),
        headers.get("warc-target-uri"),
    )


def _parse_gzip_member(
    content: bytes, start: int
) -> tuple[int, str, str | None, str | None] | None:
    """Like `_parse_plain_record`, but for a gzip member. If it holds several records, only the first is parsed."""
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    pos = start
    try:
        while not decompressor.eof and pos < len(content):
            chunks.append(
                decompressor.decompress(content[pos : pos + _INFLATE_CHUNK_BYTES])
            )
            pos = min(pos + _INFLATE_CHUNK_BYTES, len(content))
    except zlib.error:
        return None
    parsed = _parse_plain_record(b"".join(chunks), 0) if decompressor.eof else None
    return parsed and (pos - len(decompressor.unused_data), *parsed[1:])


def _matches_digest(block: memoryview, expected_digest: str) -> bool:
    """Check a block against its declared hex or Base32 digest. Return True if the algorithm is missing or unknown."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
