"""Read records from CSV files that are too large for one task, following the parsing rules of `csv_text`.

Spark splits these files into blocks of lines. Quoted fields may contain line breaks, so whether a line starts a
record depends on the surrounding lines. Record boundaries are resolved in two stages, first within each block and
then across the blocks of each file, so no task ever holds more than one block of text.
"""

from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidebook.functions.csv_text import closes_quotes, ends_in_quotes
from tidebook.operators.combine import stack
from tidebook.sources.folders import escape_glob

Materializer = Callable[[DataFrame], DataFrame]

_BLOCK_KEY = ["file", "block"]
# Shuffle partition multiplier. Blocks are few and large, and extra partitions make two unlikely to share a task.
_SPREAD = 8
# Makes a scan skip lines over the length limit without buffering them.
_LINE_LENGTH_LIMIT_OPTIONS = {
    "mapreduce.input.linerecordreader.line.maxlength": "1000000"
}


def read_records_and_headers(
    spark: SparkSession, paths: Collection[str], materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the records (`file`, `record`, `is_header`) and headers (`file`, `header`). Paths are percent-encoded.

    A first pass finds the headers and the files in which a line ends inside quotes. All other files have one
    record per line and are processed without a shuffle.
    """
    lines = _read_lines(spark, paths)
    headers = materialize(_find_headers(lines, F.col("block") == 0))
    if multiline_paths := {
        path for (path,) in headers.where("has_open_quotes").select("file").collect()
    }:
        merged = _join_quoted_lines(
            _with_quote_state(
                _read_lines_with_endings(spark, multiline_paths), materialize
            ),
            materialize,
        )
        merged = merged.withColumn(
            "text", F.regexp_replace("text", r"\r?\n\z|\r\z", "")
        )
        single_line_paths = set(paths) - multiline_paths
        lines = (
            stack([merged, _read_lines(spark, single_line_paths)])
            if single_line_paths
            else merged
        )
    if headers.where(~ends_in_quotes(F.col("header"))).count() < len(paths):
        headers = materialize(_find_headers(lines, F.lit(True)))
    headers = headers.select("file", "header")
    records = lines.where(_is_non_blank()).select(
        *_BLOCK_KEY, F.col("text").alias("record")
    )
    missing_headers = headers.where(F.isnull("header")).withColumn(
        "is_header", F.lit(True)
    )
    return (
        _with_header_flag(records.join(headers, "file")).union(missing_headers),
        headers,
    )


def _scan(spark: SparkSession, paths: Collection[str], **options: str) -> DataFrame:
    lines = spark.read.options(**options).text(
        [escape_glob(unquote(path)) for path in paths]
    )
    block_cols = "_metadata.file_path", "_metadata.file_block_start"
    return lines.select(*block_cols, F.monotonically_increasing_id(), "value").toDF(
        *_BLOCK_KEY, "line", "text"
    )


def _read_lines(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    return _with_position(_scan(spark, paths).withColumn("part", F.lit(0)))


def _with_position(lines: DataFrame) -> DataFrame:
    return lines.select(
        *_BLOCK_KEY, F.struct("block", "line", "part").alias("place"), "text"
    )


def _read_lines_with_endings(spark: SparkSession, paths: set[str]) -> DataFrame:
    """Read lines with their line endings, which count as data inside quoted fields.

    Text scans strip line endings, so each file is scanned with a single separator that is then appended again.
    """
    lf_files = (
        _scan(spark, paths, lineSep="\n", **_LINE_LENGTH_LIMIT_OPTIONS)
        .select("file")
        .distinct()
    )
    lf_paths = {path for (path,) in lf_files.collect()}
    chunks = stack(
        _scan(spark, matching_paths, lineSep=line_sep).withColumn(
            "text", F.concat("text", F.lit(line_sep))
        )
        for line_sep, matching_paths in (("\n", lf_paths), ("\r", paths - lf_paths))
        if matching_paths
    )
    lines = F.posexplode(
        F.regexp_extract_all("text", F.lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0)
    ).alias("part", "text")
    return _with_position(chunks.select(*_BLOCK_KEY, "line", lines))


def _is_non_blank() -> Column:
    """Return true for non-blank lines. The first-character comparison short-circuits the regex for most lines."""
    return (F.col("text") >= "!") | F.col("text").rlike(r"[^ \t]")


def _find_headers(lines: DataFrame, is_header_candidate: Column) -> DataFrame:
    is_quote_open = F.col("text").contains('"') & ends_in_quotes(F.col("text"))
    candidate = F.when(is_header_candidate & _is_non_blank(), F.struct("place", "text"))
    # With `collect_set`, Spark keeps one running minimum per file. With `bool_or` it would sort all these lines first.
    has_open_quotes = F.array_contains(F.collect_set(is_quote_open), True)
    aggregations = F.min(candidate)["text"].alias("header"), has_open_quotes.alias(
        "has_open_quotes"
    )
    return (
        lines.where(is_header_candidate | is_quote_open)
        .groupBy("file")
        .agg(*aggregations)
    )


def _with_header_flag(records: DataFrame) -> DataFrame:
    """Flag one record matching the header text as the header, and treat its duplicates as data.

    The header is not identified by `place`, since file splits can differ between scans when executors are added
    or removed.
    """
    matches_header = F.col("record").eqNullSafe(F.col("header"))
    is_first = (
        F.row_number().over(Window.partitionBy(_BLOCK_KEY).orderBy("record")) == 1
    )
    header_candidates = records.where(matches_header).withColumn(
        "block", F.when(~is_first, F.col("block"))
    )
    data_records = records.where(~matches_header).select(
        "file", "record", F.lit(False).alias("is_header")
    )
    return data_records.union(
        header_candidates.select("file", "record", F.isnull("block") & is_first)
    )


def _cumulative_window(partition_cols: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _next_non_null(column: str, partition_cols: list[str], order_col: str) -> Column:
    """Return the column's next non-null value. The window is ordered descending so that it runs in linear time."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(column, ignorenulls=True).over(window)


def _accumulate_quote_transitions(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose each transition of the quote state (1 inside quotes, 0 outside) with all preceding transitions.

    A transition is a `reset`, which overrides the prior state unless null, followed by a number of `flips`.
    """
    cumulative = transitions.withColumn("all_flips", F.sum("flips").over(window))
    reset = F.last(
        F.col("reset") + F.col("flips") - F.col("all_flips"), ignorenulls=True
    ).over(window)
    return cumulative.withColumns({"reset": reset, "flips": F.col("all_flips")}).drop(
        "all_flips"
    )


def _apply_quote_transition(start_state: Column, transition: Column) -> Column:
    return F.pmod(
        F.coalesce(transition["reset"], start_state)
        + F.coalesce(transition["flips"], F.lit(0)),
        F.lit(2),
    )


def _with_quote_state(lines: DataFrame, materialize: Materializer) -> DataFrame:
    """Flag whether each line starts (`continues`) or ends (`continued`) inside a properly closed quoted field.

    A line that reveals an earlier opening quote to be unmatched is parsed as if no quote were open.
    """
    text = F.col("text")
    closes = F.col("closes")
    transition = F.struct("reset", "flips")
    has_quote = text.contains('"')
    flagged_lines = lines.withColumns(
        {
            "closes": F.when(has_quote, closes_quotes(text)),
            "flips": (has_quote & ends_in_quotes(text)).cast("int"),
        }
    )
    reopens = ends_in_quotes(text, starts_in_quotes=True).cast("int")
    end_state_if_quoted = (
        F.when(closes, reopens).when(~closes, F.col("flips")).otherwise(1)
    )
    transitions = flagged_lines.withColumn(
        "reset", F.when(F.col("flips") == end_state_if_quoted, 0)
    )
    transitions = transitions.repartition(
        _SPREAD * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *_BLOCK_KEY,
    )
    transitions = transitions.withColumn(
        "will_close", _next_non_null("closes", _BLOCK_KEY, "place")
    )
    prev_transition = F.lag(transition).over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    )
    line_transitions = materialize(
        _accumulate_quote_transitions(
            transitions, _cumulative_window(_BLOCK_KEY, "place")
        ).withColumn("before", prev_transition)
    )

    last_transition = [
        F.max_by(name, "place").alias(name) for name in ("reset", "flips")
    ]
    first_closes_flag = F.min_by(
        closes, F.when(closes.isNotNull(), F.col("place"))
    ).alias("closes")
    block_transitions = _accumulate_quote_transitions(
        line_transitions.groupBy(_BLOCK_KEY).agg(*last_transition, first_closes_flag),
        _cumulative_window(["file"], "block"),
    )
    start_state = _apply_quote_transition(
        F.lit(0), F.lag(transition).over(Window.partitionBy("file").orderBy("block"))
    )
    block_states = block_transitions.select(
        *_BLOCK_KEY,
        start_state.alias("start"),
        _next_non_null("closes", ["file"], "block").alias("closes_later"),
    )
    will_close = F.coalesce("will_close", "closes_later", F.lit(False))
    return line_transitions.join(materialize(block_states), _BLOCK_KEY).select(
        *lines.columns,
        (
            (_apply_quote_transition(F.col("start"), F.col("before")) == 1)
            & F.coalesce(closes, will_close)
        ).alias("continues"),
        ((_apply_quote_transition(F.col("start"), transition) == 1) & will_close).alias(
            "continued"
        ),
    )


def _join_quoted_lines(lines: DataFrame, materialize: Materializer) -> DataFrame:
    """Reassemble multiline records within blocks, then merge the remaining fragments (at most two per block)."""
    is_fragment = F.col("continues") | F.col("continued")
    within_blocks = materialize(
        _concat_record_parts(lines.where(is_fragment), _BLOCK_KEY)
    )
    across_blocks = _concat_record_parts(within_blocks.where(is_fragment), ["file"])
    complete_records = lines.where(~is_fragment).unionByName(
        within_blocks.where(~is_fragment)
    )
    return complete_records.unionByName(
        across_blocks.withColumn("block", F.col("place.block"))
    )


def _concat_record_parts(fragments: DataFrame, partition_cols: list[str]) -> DataFrame:
    numbered = fragments.withColumn(
        "record_no",
        F.count_if(~F.col("continues")).over(
            _cumulative_window(partition_cols, "place")
        ),
    )
    merged = numbered.groupBy(*partition_cols, "record_no").agg(
        F.min("place").alias("place"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", "text")))["text"], ""
        ).alias("text"),
        F.bool_and("continues").alias("continues"),
        F.bool_and("continued").alias("continued"),
    )
    return merged.drop("record_no")
