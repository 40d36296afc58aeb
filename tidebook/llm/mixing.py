"""Interleave sources with Pfair scheduling so that every segment of the training stream matches the target weights.

Each source's documents are shuffled, concatenated and split into equal-sized blocks. Block j (0-based) of a source
with weight w is released at slot floor(j / w) and is due by slot ceil((j + 1) / w). Each slot is assigned to the
released block with the earliest deadline. After any number of slots, every source is then less than one block away
from its share (Baruah et al., "Proportionate Progress", 1996).

Releases and deadlines are derived from double-precision weights using integer arithmetic. The schedule has one row
per block and its computation is distributed, regardless of the number of sources. Only built-in functions are used.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.deadlines import assign_slots
from tidebook.llm.frames import text_of, integer_divide, expand_struct
from tidebook.sources.folders import materialize, workspace

# Split each source into ranges of its shuffled order, so that a dominant source does not cause partition skew.
_RANGES_PER_PARTITION = 8
# Generate block and epoch numbers in chunks of this size, so that arrays stay bounded as the stream grows.
_CHUNK_SIZE = 1024
# Bit width of the highest-weighted source's ticket count: more than a double's precision, but still fits in a long.
_TICKET_BITS = 62


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    `weights` maps sources to their target weights, in any unit. If omitted, a source's weight is its size raised to
    `exponent`, which upsamples small sources. Weights are rounded only if `period` is set, to about 1 in `period`
    but never down to 0, which makes the schedule periodic.

    Sizes are in characters, or in documents if `by_documents` is set. The stream has `slots` blocks, by default as
    many as the weighted sources fill. A source with too little text is repeated until its slots are filled. If
    `most_epochs` is set, it stops after that many epochs, leaving its later slots empty and missing its target weight.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    period: int | None = None
    block_size: int = 16_384
    by_documents: bool = False
    slots: int | None = None
    most_epochs: int | None = None
    seed: int = 0


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Assign each row a position in the stream, which is ordered by `slot` and `block_offset`.

    Only the `keep` columns are shuffled and returned, so omit the text if you only need the schedule.
    Positions are computed without them, so they are shuffled at most once, or twice if there are duplicate rows.

    Also adds the source's `weight`, the row's `epoch`, the `block` it starts in with its `release` and `deadline`,
    and `in_mix`: whether the slot falls within the stream. Every row is returned for epoch 0, and again for each
    later epoch in which it is in the mix. Rows from a source with no weight have no position and are not in the mix.
    Documents are never split, so in characters a source can be ahead by one block plus the rest of one document.

    Null is treated as a separate source, and weights for absent sources are ignored. Null and empty texts count as
    one character. Duplicate rows each get a position. Deadline ties are broken by higher weight, then by source name.
    """
    shuffle_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", text_of()), 1
    )
    size = (
        F.lit(1) if config.by_documents else F.greatest(F.length(text_of()), F.lit(1))
    )
    keyed_docs = docs.select(
        F.struct(*keep).alias("doc"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(F.col("source").cast("string").alias("label")).alias("origin"),
        shuffle_key.alias("lot"),
        size.alias("size"),
    )
    with workspace() as store:
        positions = materialize(
            _assign_positions(store(keyed_docs.drop("doc")), config, store)
        )
    join_keys = ["lot", "origin"]
    if not positions.where("copy > 1").isEmpty():
        keyed_docs = keyed_docs.withColumn("copy", _copy_number(join_keys))
        join_keys = [*join_keys, "copy"]
    return expand_struct(
        keyed_docs.join(positions, join_keys), F.col("place"), keep="doc.*"
    )


def _assign_positions(
    doc_sizes: DataFrame, config: MixtureConfig, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the stream positions (`place`) of each `lot`, `origin` and `copy`, using only document sizes."""
    num_ranges = _RANGES_PER_PARTITION * int(
        doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    with_ranges = doc_sizes.withColumn(
        "range", integer_divide(F.col("lot"), 2**63 // num_ranges)
    )
    range_sizes = store(
        with_ranges.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    )
    shares = store(
        _allocate_source_shares(
            range_sizes.groupBy("origin").agg(F.sum("size").alias("total")), config
        )
    )
    range_starts = store(
        range_sizes.select(
            "origin",
            "range",
            _cumulative_size_before(["origin"], "range").alias("range_start"),
        )
    )
    schedule = assign_slots(
        _generate_blocks(shares), ["deadline", F.desc("tickets"), "origin"]
    ).select("origin", "block", "slot")
    in_mix = F.coalesce(F.col("slot") < F.col("slots"), F.lit(False))
    allocations = (
        schedule.join(shares, "origin")
        .groupBy(*shares.columns)
        .agg(F.count_if(in_mix).alias("granted"))
    )

    position = F.col("range_start") + _cumulative_size_before(
        ["origin", "range"], "lot", "size"
    )
    copy_number = _copy_number(["origin", "range", "lot"]).alias("copy")
    doc_positions = with_ranges.join(range_starts, ["origin", "range"]).select(
        "lot", "origin", copy_number, position.alias("position")
    )
    with_epochs = _expand_epochs(
        doc_positions.join(store(allocations), "origin", "left"), config
    )
    position = F.col("epoch") * F.col("total") + F.col("position")
    block = F.col("block")
    tickets = F.col("tickets")
    period = F.col("period")
    with_blocks = with_epochs.withColumn(
        "block", integer_divide(position, config.block_size)
    )
    placement = F.struct(
        F.coalesce(tickets / period.cast("double"), F.lit(0.0)).alias("weight"),
        "epoch",
        "block",
        _release_slot(block, tickets, period).alias("release"),
        _deadline_slot(block, tickets, period).alias("deadline"),
        "slot",
        (position % config.block_size).alias("block_offset"),
        in_mix.alias("in_mix"),
    )
    return with_blocks.join(schedule, ["origin", "block"], "left").select(
        "lot", "origin", "copy", placement.alias("place")
    )


def _copy_number(partition_cols: list[str]) -> Column:
    """Number the rows that share a shuffle key. Rows of equal size are interchangeable."""
    return F.row_number().over(Window.partitionBy(*partition_cols).orderBy("size"))


def _release_slot(block: Column, tickets: Column, period: Column) -> Column:
    return _floor_div(block * period, tickets)


def _deadline_slot(block: Column, tickets: Column, period: Column) -> Column:
    return _ceil_div((block + 1) * period, tickets)


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division. Unlike `integer_divide`, this also accepts decimals too large for a long."""
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)


def _cumulative_size_before(partition_cols: list[str], *order_cols: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _allocate_source_shares(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each weighted source's `tickets` (slots per `period`), block count (`filled`) and the stream's `slots`."""
    if config.weights is None:
        weight = F.pow("total", config.exponent)
    else:
        configured_weights = (
            F.when(F.col("origin.label").eqNullSafe(name), float(w))
            for name, w in config.weights.items()
        )
        weight = F.coalesce(*configured_weights, F.lit(0.0))
    weighted = sources.withColumn("weight", weight).where("weight > 0")
    weight = F.col("weight")
    num_blocks = _ceil_div(F.col("total"), config.block_size)
    total_weight, max_weight, total_blocks = weighted.agg(
        F.sum(weight), F.max(weight), F.sum(num_blocks)
    ).first()
    if config.period is None:
        # Scaling by powers of two keeps the ratios exact.
        tickets = weight / 2.0 ** math.frexp(max_weight or 1)[1] * 2.0**_TICKET_BITS
    else:
        tickets = F.round(weight / total_weight * config.period)
    tickets = F.greatest(tickets.cast("long"), F.lit(1))
    shares = weighted.select(
        "origin", "total", num_blocks.alias("filled"), tickets.alias("tickets")
    )
    period = shares.agg(F.sum(F.col("tickets").cast("decimal(38, 0)"))).first()[0]
    slots = total_blocks if config.slots is None else config.slots
    return shares.withColumns(
        {
            "period": F.lit(period).cast("decimal(38, 0)"),
            "slots": F.lit(slots).cast("long"),
        }
    )


def _generate_blocks(shares: DataFrame) -> DataFrame:
    """Generate the blocks to schedule: those released within the stream, plus all in each source's first epoch."""
    block = F.col("block")
    tickets = F.col("tickets")
    period = F.col("period")
    num_blocks = F.greatest(
        "filled", _ceil_div(F.col("slots").cast("decimal(38, 0)") * tickets, period)
    )
    overflow_error = F.raise_error(
        F.lit(
            "A weight is so small that the source's slots cannot be numbered. Set it to 0."
        )
    )
    last_block = F.when(
        num_blocks * period.cast("double") / tickets < 2.0**63, num_blocks - 1
    ).otherwise(overflow_error)
    chunks = _split_range_into_chunks(shares, last_block).repartition("origin", "first")
    return _explode_chunks(chunks, "block").select(
        "origin",
        "tickets",
        "block",
        _release_slot(block, tickets, period).alias("release"),
        _deadline_slot(block, tickets, period).alias("deadline"),
    )


def _expand_epochs(doc_positions: DataFrame, config: MixtureConfig) -> DataFrame:
    """Emit each row for `epoch` 0 and for every later epoch in which it starts within its source's `granted` blocks."""
    last_epoch = integer_divide(
        F.col("granted") * config.block_size - 1 - F.col("position"), F.col("total")
    )
    if config.most_epochs is not None:
        last_epoch = F.when(
            last_epoch >= config.most_epochs, config.most_epochs - 1
        ).otherwise(last_epoch)
    return _explode_chunks(
        _split_range_into_chunks(
            doc_positions, F.greatest(last_epoch, F.lit(0)).cast("int")
        ),
        "epoch",
    )


def _split_range_into_chunks(df: DataFrame, last: Column) -> DataFrame:
    """Emit one row per chunk of the range from 0 to `last`, inclusive."""
    return df.withColumn("last", last).withColumn(
        "first", F.explode(F.sequence(F.lit(0), "last", F.lit(_CHUNK_SIZE)))
    )


def _explode_chunks(chunks: DataFrame, output_col: str) -> DataFrame:
    indices = F.sequence("first", F.least(F.col("first") + _CHUNK_SIZE - 1, "last"))
    return chunks.withColumn(output_col, F.explode(indices)).drop("first", "last")
