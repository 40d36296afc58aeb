"""Cluster near-duplicates by the exact Jaccard similarity of their shingles, using a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose gives all pairwise overlaps. Bounds derived from
the set sizes prune almost all of that product without missing any links:

- Overlap filter: the fraction of a row's shingles that occur in other rows must reach the threshold.
- Prefix filter: linked rows must overlap in their *prefixes*, the rarest columns without which a row cannot link.
- Length filter: the ratio of the smaller set's size to the larger's must reach the threshold.

Rows with the same size and entries (exact duplicates, or one template filled with different values) share a `twin`
signature and are deduplicated to one representative. The representatives are partitioned into blocks of bounded size,
keeping similar rows together. Two blocks with overlapping prefixes form a tile, which one task multiplies. Each pair
of rows belongs to at most one tile. Within a large group of near-duplicates, a lower bound on the overlaps proves
most links without needing a tile (see `circles`).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm import tiles
from tidebook.llm.circles import find_similarity_groups
from tidebook.llm.frames import to_utf8_bytes, bind_once, text_of, integer_divide
from tidebook.llm.incidence import SHARD_ENTRIES, build_incidence_matrix
from tidebook.operators.components import connected_components
from tidebook.operators.skew import join_summary
from tidebook.sources.folders import materialize, workspace


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle width in `words`, and the minimum Jaccard similarity in `percent` for two documents to link."""

    words: int = 5
    percent: int = 80


@dataclass(frozen=True)
class BlockingConfig:
    """Target rows and entries per block, and target entries per shard. These settings do not affect results."""

    rows: int = 512
    entries: int = 500_000
    shard_entries: int = SHARD_ENTRIES


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (smallest id in its component) and `n_links`.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle width is a single
    shingle. Null texts and texts without words have no shingles and no links. The threshold is inclusive. Shingles
    are identified by 64-bit hashes.

    Rows with the same id and text are deduplicated to one result. Other rows with a duplicate or null id are treated
    as separate documents. `component_id` is null if all ids in the component are null.
    """
    clustered = _cluster_documents(
        _with_unique_key(docs), similarity, blocking, count_links=True
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, preserving the input columns."""
    keyed = _with_unique_key(docs)
    duplicates = materialize(
        _cluster_documents(keyed, similarity, blocking, count_links=False)
        .where("NOT is_first")
        .select("key")
    )
    return keyed.join(duplicates, "key", "left_anti").select("doc.*")


def _with_unique_key(docs: DataFrame) -> DataFrame:
    """Deduplicate into `doc` structs with a unique `key`: the id, or a hash of id and text if null or duplicated."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("doc")
    )
    invalid_ids = materialize(
        rows.groupBy(F.col("key").alias("id"))
        .count()
        .where("count > 1 OR id IS NULL")
        .select("id")
    )
    if invalid_ids.isEmpty():
        return rows
    id_matches = F.col("key").eqNullSafe(F.col("id"))
    surrogate_key = F.xxhash64(F.col("key").isNull(), "key", text_of("doc.text"))
    rekeyed = (
        rows.join(invalid_ids, id_matches, "left_semi")
        .withColumn("key", surrogate_key)
        .dropDuplicates(["key"])
    )
    return rows.join(invalid_ids, id_matches, "left_anti").unionByName(rekeyed)


def _cluster_documents(
    keyed: DataFrame,
    similarity: SimilarityConfig,
    blocking: BlockingConfig,
    count_links: bool,
) -> DataFrame:
    """Assign each document to a component. Without `count_links`, `n_links` only indicates whether it has links."""
    percent = similarity.percent
    size = F.col("size")
    shared = F.col("shared")
    texts = keyed.select(
        "key",
        F.col("doc.doc_id").cast("long").alias("doc_id"),
        to_utf8_bytes("doc.text").alias("text"),
    )
    with workspace() as store:
        rows = build_incidence_matrix(
            texts, similarity.words, store, blocking.shard_entries
        )
        is_candidate = (size > 0) & (100 * shared >= percent * size)
        rows = store(
            rows.withColumn(
                "shared",
                F.aggregate(
                    "entries",
                    F.lit(0).cast("long"),
                    lambda acc, entry: acc + entry.weight,
                ),
            )
            .withColumn("entries", F.when(is_candidate, F.col("entries")))
            .withColumn(
                "twin",
                F.unhex(
                    F.sha2(
                        F.concat(size.cast("string"), F.col("entries").cast("string")),
                        256,
                    )
                ),
            )
        )
        candidates = rows.where(F.col("twin").isNotNull())
        first_values = [
            F.first(name).alias(name) for name in ("size", "shared", "entries")
        ]
        representatives = candidates.groupBy("twin").agg(
            F.min("key").alias("key"),
            F.min(_canonical_order()).alias("first"),
            F.count("*").alias("copies"),
            *first_values,
        )
        representatives = store(_with_prefixes(representatives, percent))
        groups = find_similarity_groups(
            representatives, percent, blocking.rows, count_links, store
        )
        links = store(
            _multiply_candidate_tiles(
                store(_assign_blocks(representatives, groups, blocking)), percent
            )
        ).unionByName(groups)
        components = store(_resolve_components(representatives, links, percent, store))

        linked = candidates.select("key", "twin").join(components, "twin")
        canonical_doc = F.coalesce("first", _canonical_order())
        return materialize(
            rows.select("key", "doc_id", "size")
            .join(linked, "key", "left")
            .select(
                "key",
                "doc_id",
                size.alias("n_shingles"),
                canonical_doc.doc_id.alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                (canonical_doc.key == F.col("key")).alias("is_first"),
            )
        )


def _canonical_order() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")


def _prefix_length(weight: Column) -> Column:
    """Return the number of leading entries needed to cover `weight` shingles."""

    def make_state(length: Column, remaining: Column) -> Column:
        return F.struct(length.alias("taken"), remaining.alias("lacking"))

    def add_entry(acc: Column, entry: Column) -> Column:
        return make_state(
            acc.taken + (acc.lacking > 0).cast("int"), acc.lacking - entry.weight
        )

    return F.aggregate(
        "entries", make_state(F.lit(0), weight), add_entry, lambda acc: acc.taken
    )


def _with_prefixes(rows: DataFrame, percent: int) -> DataFrame:
    """Add each row's `prefix` and `anchor`, a MinHash of its median-level columns that near-duplicates often share."""
    entries = F.col("entries")
    min_overlap = integer_divide(percent * F.col("size") + 99, 100)
    median_level = entries[_prefix_length(F.ceil(F.col("shared") / 2)) - 1].level
    return rows.withColumns(
        {
            "columns": entries["column"],
            "weights": entries["weight"],
            "prefix": F.slice(
                entries["column"], 1, _prefix_length(F.col("shared") - min_overlap + 1)
            ),
            "anchor": bind_once(
                median_level,
                lambda level: F.filter(entries, lambda e: e.level == level)[0][
                    "column"
                ],
            ),
        }
    ).drop("entries")


def _assign_blocks(
    representatives: DataFrame, groups: DataFrame, blocking: BlockingConfig
) -> DataFrame:
    """Partition rows into blocks of the target size, by similarity group or, for ungrouped rows, by anchor.

    Candidate tiles are generated per `party`, a set of `n_blocks` blocks: a whole similarity group or a single block.
    """
    in_group = F.col("root").isNotNull()
    rows = representatives.join(groups.select("key", "root"), "key", "left")
    rows = rows.withColumn(
        "anchor", F.when(in_group, F.xxhash64("root")).otherwise(F.col("anchor"))
    )
    row_cost = F.greatest(F.size("columns"), F.lit(blocking.entries // blocking.rows))
    bucket_counts = rows.groupBy("anchor").agg(
        F.ceil(F.sum(row_cost) / blocking.entries).alias("parts")
    )
    bucket = F.pmod(F.xxhash64("key"), F.col("parts"))
    block_set = F.when(in_group, F.col("anchor")).otherwise(
        F.xxhash64("anchor", bucket)
    )
    n_blocks = F.when(in_group, F.col("parts")).otherwise(1)
    block_cols = {
        "party": block_set,
        "n_blocks": n_blocks,
        "in_circle": in_group,
        "block": F.xxhash64(block_set, bucket % n_blocks),
    }
    assigned = join_summary(rows, bucket_counts, ["anchor"]).withColumns(block_cols)
    return assigned.select(
        *block_cols, "key", "size", "copies", "columns", "weights", "prefix"
    )


def _meetings(rows: DataFrame, percent: int) -> DataFrame:
    """Return (`block`, `other`) pairs that may hold unresolved links, with their shared prefix columns in `met_in`."""

    def explode_blocks(side: str) -> Column:
        indices = F.sequence(F.lit(0).cast("long"), F.col(f"{side}.n_blocks") - 1)
        return F.explode(
            F.transform(indices, lambda index: F.xxhash64(f"{side}.party", index))
        )

    prefix_entries = rows.select(
        "party", "n_blocks", "in_circle", "size", F.explode("prefix").alias("column")
    )
    prefix_stats = prefix_entries.groupBy(
        "column", "party", "n_blocks", "in_circle"
    ).agg(
        F.count("*").alias("rows"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
    )
    is_unresolved = (F.col("a.party") != F.col("b.party")) | (
        (F.col("a.rows") > 1) & ~F.col("a.in_circle")
    )
    passes_length_filter = 100 * F.least("a.most", "b.most") >= percent * F.greatest(
        "a.least", "b.least"
    )
    return (
        prefix_stats.alias("a")
        .join(prefix_stats.alias("b"), "column")
        .where(is_unresolved & passes_length_filter)
        .groupBy(
            F.struct("a.party", "a.n_blocks").alias("ours"),
            F.struct("b.party", "b.n_blocks").alias("theirs"),
        )
        .agg(F.collect_list("column").alias("met_in"))
        .withColumn("block", explode_blocks("ours"))
        .select("block", explode_blocks("theirs").alias("other"), "met_in")
    )


def _multiply_candidate_tiles(rows: DataFrame, percent: int) -> DataFrame:
    """Find candidate tiles, shuffle only the rows each one needs, and multiply them to find links."""
    # Force a sort-merge join: Spark sizes the pairs before a group's blocks are exploded and might broadcast them.
    candidates = rows.join(_meetings(rows, percent).hint("merge"), "block").where(
        F.arrays_overlap("prefix", "met_in")
    )
    tiled = candidates.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    by_tile = tiled.select(
        "low", "high", "block", "key", "size", "copies", "columns", "weights"
    ).groupBy("low", "high")
    return by_tile.applyInArrow(
        lambda tile: tiles.find_tile_links(tile, percent), tiles.LINKS_SCHEMA
    )


def _resolve_components(
    representatives: DataFrame,
    links: DataFrame,
    percent: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """For each `twin` signature with links, return its component's `first` document and `n_links` per member."""
    roots = connected_components(links.select("key", "root")).toDF("key", "root")
    link_counts = links.groupBy("key").agg(F.sum("partners").alias("partners"))
    # Rows with the same signature overlap only in their shared shingles, which may be too few to reach the threshold.
    has_internal_links = (100 + percent) * F.col("shared") >= 2 * percent * F.col(
        "size"
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.when(
        has_internal_links, F.col("copies") - 1
    ).otherwise(0)
    linked = store(
        representatives.join(link_counts, "key", "left")
        .join(roots, "key", "left")
        .select(
            "twin",
            "first",
            F.coalesce("root", "key").alias("root"),
            n_links.alias("n_links"),
        )
        .where("n_links > 0")
    )
    canonical_docs = linked.groupBy("root").agg(F.min("first").alias("first"))
    return join_summary(linked.drop("first"), canonical_docs, ["root"]).drop("root")
