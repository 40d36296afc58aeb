"""Build a training stream from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm import quality
from tidebook.llm.decontamination import decontaminate
from tidebook.llm.frames import replace_doc_text
from tidebook.llm.jaccard import drop_near_duplicates
from tidebook.llm.line_dedup import EVERY_LINE, dedup_lines
from tidebook.llm.mixing import mix_sources
from tidebook.llm.queries import table
from tidebook.session import build_session
from tidebook.sources.folders import IterativeMaterializer


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    evaluated_docs = quality.evaluate_quality(
        quality.measure(_pack_original_row(docs, "lang", "text")).drop("text")
    )
    return evaluated_docs.where("kept").select("given.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, and drop documents that become blank as a result."""
    packed_docs = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("given"), "doc_id", "text"
    )
    deduped_docs = dedup_lines(packed_docs, EVERY_LINE)
    is_unchanged = F.col("n_removed_lines") == 0
    doc = F.when(is_unchanged, F.col("given").withField("text", F.col("text")))
    doc = doc.otherwise(replace_doc_text(deduped_docs, "given", F.col("text")))
    return (
        deduped_docs.where(is_unchanged | F.col("text").rlike(r"\S"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark, and drop documents that are mostly benchmark text."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training stream, downsampling large sources and upsampling small ones to target weights."""
    return (
        mix_sources(docs).where("in_mix").drop("in_mix").orderBy("slot", "block_offset")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next.

    Only the latest stage's output is retained in scratch space. The first stage drops null and empty texts, and the
    third drops duplicate rows. Extra columns and nulls in other columns pass through, and an empty table produces an
    empty stream.
    """
    docs = table(spark, sf_dir, "documents")
    materializer = IterativeMaterializer()
    for _, stage in STAGES:
        docs = materializer.run(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_original_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select `required_cols` and nest the full row in a `given` struct to avoid collisions with operator columns."""
    return docs.select(F.struct("*").alias("given"), *required_cols)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("stream", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.tables).orderBy("slot", "block_offset").write.parquet(
        options.stream
    )
