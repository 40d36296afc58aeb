"""Queries that run the text operators on a folder with the Parquet tables `documents`, `benchmark` and `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm import quality
from tidebook.llm.decontamination import find_contamination
from tidebook.llm.html_text import extract_text
from tidebook.llm.jaccard import jaccard_join
from tidebook.llm.language_model import score_documents
from tidebook.llm.licences import scan_licences
from tidebook.llm.line_dedup import EVERY_LINE, dedup_lines
from tidebook.llm.mixing import mix_sources
from tidebook.llm.secret_scan import scan_secrets


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return scan_licences(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(table(spark, folder, "documents"), held_out)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across all documents, keeping the first occurrence."""
    return dedup_lines(table(spark, folder, "documents"), EVERY_LINE)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and return the text with them removed."""
    contamination = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "clean_text",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and tokeniser metrics, and whether it passes the quality filter."""
    doc_metrics = quality.measure(
        table(spark, folder, "documents").select("doc_id", "lang", "text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metric_cols = ["script", "n_tokens", *quality.METRICS, "out_of_band"]
    return quality.evaluate_quality(doc_metrics.drop("text")).select(
        "doc_id", *count_cols, "base_failed", "kept", *metric_cols
    )


def source_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's positions in a stream that weights every source by the square root of its size."""
    return mix_sources(table(spark, folder, "documents"), keep=["doc_id", "source"])


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of likely credentials in each document, with counts and a digest of the regex matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )
