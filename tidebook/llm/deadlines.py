"""Distributed earliest-deadline-first (EDF) scheduling of jobs that take one slot each.

A job never waits for a lower-priority one. For any k, the top k jobs therefore occupy exactly the slots at which
their queue is non-empty, and queue lengths can be computed from running sums and minima. One pass over the release
and slot events narrows each slot's job to one of 16 priority bands. Each further pass subdivides the bands until
they hold one job each. The result matches sequential EDF and takes a logarithmic number of passes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidebook.llm.frames import integer_divide
from tidebook.operators.ordering import with_running_totals
from tidebook.sources.folders import materialize, workspace

_NUM_BANDS = 16
# Longer queues are split into chunks of this many rows, and only one row of totals per chunk is carried forward.
_CHUNK_SIZE = 4096


def assign_slots(
    jobs: DataFrame, priority_order: Sequence[Column | str], stretch: int = _CHUNK_SIZE
) -> DataFrame:
    """Add each job's `slot`, giving every slot to the highest-priority pending job whose `release` has been reached.

    `priority_order` must have no ties. Slots with no pending job stay empty and add no processing cost.
    `stretch` is the chunk size in rows.
    """
    with workspace() as store:
        ranked = store(_with_row_index(jobs, priority_order, "rank"))
        releases = ranked.select(
            F.col("release").alias("time"), F.lit(False).alias("is_slot"), "rank"
        )
        slots = _find_occupied_slots(
            store(_with_row_index(releases, ["time", "rank"], "at")), stretch
        )
        # A slot's rank is the lower bound of the band known to contain its job.
        events = releases.union(slots.select("time", F.lit(True), F.lit(0)))
        events = _with_row_index(events, ["time", "is_slot", "rank"], "at")

        width, num_jobs = 1, ranked.count()
        while width < num_jobs:
            width *= _NUM_BANDS
        while width > 1:
            events = (
                _narrow_bands(store(events), width, stretch)
                if width > stretch
                else _narrow_bands(events, width)
            )
            width //= _NUM_BANDS
        assignments = events.where("is_slot").select(
            "rank", F.col("time").alias("slot")
        )
        return materialize(ranked.join(assignments, "rank").drop("rank"))


def _with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    indexed = with_running_totals(df, order_by, {"rows": F.lit(1)})
    return indexed.select(*df.columns, F.col("rows_before").alias(index_col))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _find_occupied_slots(releases: DataFrame, stretch: int) -> DataFrame:
    """Return the `time` of each occupied slot. These do not depend on job priority, so FIFO order is used."""
    df = releases.withColumns(
        {
            "stretch": integer_divide(F.col("at"), stretch),
            "idle": F.col("time") - F.col("at"),
        }
    )
    chunk_offsets = df.groupBy("stretch").agg(F.max("idle").alias("idle"))
    chunk_offsets = chunk_offsets.select(
        "stretch",
        F.max("idle").over(_before(Window.orderBy("stretch"))).alias("idle_before"),
    )
    idle = F.greatest(
        "idle_before",
        F.max("idle").over(
            _cumulative_window(Window.partitionBy("stretch").orderBy("at"))
        ),
    )
    return df.join(chunk_offsets, "stretch").select((F.col("at") + idle).alias("time"))


def _narrow_bands(
    events: DataFrame, width: int, stretch: int | None = None
) -> DataFrame:
    """Move each slot from its band of `width` ranks to the sub-band that contains its job.

    Queue n holds the jobs of the first n sub-bands. Its running balance is the release count minus the slot count,
    and the queue is empty at a slot if that slot takes the balance to a new minimum.
    """
    sub_width = width // _NUM_BANDS
    rank = F.col("rank")
    keys = ["band", "stretch"]
    deltas = {
        f"queue_{n}": F.when(F.col("is_slot"), -1).otherwise(
            (rank % width < n * sub_width).cast("int")
        )
        for n in range(1, _NUM_BANDS)
    }
    chunk_id = integer_divide(F.col("at"), stretch) if stretch else F.lit(0)
    window = Window.partitionBy(*keys).orderBy("at")
    running_window = _cumulative_window(window)
    preceding_window = _before(window)
    df = events.withColumns({"band": integer_divide(rank, width), "stretch": chunk_id})
    df = df.withColumns(
        {queue: F.sum(delta).over(running_window) for queue, delta in deltas.items()}
    )
    if stretch:
        df = df.join(_waiting(df, deltas), keys)

    def is_empty(queue: str) -> Column:
        backlog = F.col(f"{queue}_waiting") if stretch else F.lit(0)
        return (
            F.col(queue) < F.least(-backlog, F.min(queue).over(preceding_window))
        ).cast("int")

    return df.select(
        "time",
        "is_slot",
        "at",
        (rank + sub_width * sum(map(is_empty, deltas))).alias("rank"),
    )


def _waiting(balances: DataFrame, deltas: dict[str, Column]) -> DataFrame:
    """Return the length of each queue at the start of each chunk of a band."""
    window = _before(Window.partitionBy("band").orderBy("stretch"))
    totals = balances.groupBy("band", "stretch").agg(
        *[F.sum(delta).alias(f"{queue}_change") for queue, delta in deltas.items()],
        *[F.min(queue).alias(f"{queue}_low") for queue in deltas],
    )
    opening_balances = totals.withColumns(
        {
            queue: F.coalesce(F.sum(f"{queue}_change").over(window), F.lit(0))
            for queue in deltas
        }
    )

    def compute_backlog(queue: str) -> Column:
        min_balance = F.min(F.col(queue) + F.col(f"{queue}_low")).over(window)
        return (F.col(queue) - F.least(min_balance, F.lit(0))).alias(f"{queue}_waiting")

    return opening_balances.select("band", "stretch", *map(compute_backlog, deltas))
