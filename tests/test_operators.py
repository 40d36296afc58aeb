"""Tests for the generic operators against plain Python, with skew thresholds lowered so small groups count as hot."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import row_counts
from tests.made_up import make_dataframe
from tests.settings import scoped_settings
from tidebook.operators import (
    components,
    country_matrix,
    ordering,
    ranking,
    sampling,
    skew,
)
from tidebook.operators.median import with_group_median
from tidebook.sources.folders import (
    IterativeMaterializer,
    exists,
    materialize,
    workspace,
)


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so work is distributed as it is at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("merge", [False, True])
def test_skew_left_join_distributes_hot_key_without_dropping_rows(spark, merge):
    left_rows = [
        ("hot", 1),
        ("hot", 1),
        ("hot", 2),
        ("plain", 3),
        ("lonely", 4),
        (None, 5),
    ]
    right_rows = (
        [("hot", 7)] * 300
        + [("plain", 8), ("plain", 9), ("unused", 0)]
        + [(None, 6)] * 50
    )
    input_dfs = make_dataframe(spark, "key string, a int", left_rows), make_dataframe(
        spark, "key string, b int", right_rows
    )
    joined = (
        skew.skew_left_join(*input_dfs, ["key"], merge, hot_rows=20)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    expected = [
        (key, a, b)
        for key, a in left_rows
        for b in [b for right_key, b in right_rows if key and right_key == key]
        or [None]
    ]
    assert Counter(row[:3] for row in joined) == Counter(expected)
    assert max(Counter(row.task for row in joined).values()) < 0.6 * len(expected)


@pytest.mark.parametrize(("m", "n"), [(4000, 4000), (3, 1_500_000)])
def test_skew_left_join_distributes_hot_key_at_default_thresholds(spark, m, n):
    def make_skewed_df(num_hot_rows: int, value_col: str):
        key = F.when(F.col("id") < num_hot_rows, "hot").otherwise("plain").alias("key")
        return materialize(
            spark.range(0, num_hot_rows + 1, numPartitions=1).select(
                key, (F.col("id") % 2).alias(value_col)
            )
        )

    joined_df = skew.skew_left_join(
        make_skewed_df(m, "a"), make_skewed_df(n, "b"), ["key"], merge=True
    )
    partition_counts = Counter()
    actual_counts = Counter()
    for partition_id, *row, count in (
        joined_df.groupBy(F.spark_partition_id(), "key", "a", "b").count().collect()
    ):
        partition_counts[partition_id] += count
        actual_counts[tuple(row)] += count
    expected_hot_counts = {
        ("hot", a, b): len(range(a, m, 2)) * len(range(b, n, 2))
        for a in (0, 1)
        for b in (0, 1)
    }
    assert actual_counts == expected_hot_counts | {("plain", m % 2, n % 2): 1}
    assert max(partition_counts.values()) < 0.5 * m * n


def test_detects_hot_group_regardless_of_byte_size(spark):
    df = materialize(
        spark.range(1_000_001).select(F.least("id", F.lit(1)).alias("key"))
    )
    assert [split_df.count() for split_df in skew.split_hot_groups(df, ["key"])] == [
        1,
        1_000_000,
    ]


def test_materializer_keeps_only_latest_iteration_and_workspace_cleans_up(spark):
    def is_on_disk(df):
        return all(exists(spark, path) for path in df.inputFiles())

    def run_iteration():
        intermediate_dfs.append(materialize(first_df))
        return intermediate_dfs[0]

    materializer = IterativeMaterializer()
    intermediate_dfs = []
    with workspace() as store:
        initial_df = store(spark.range(3))
        first_df = materializer.store(initial_df)
        second_df = materializer.run(spark, run_iteration)
    assert [
        is_on_disk(df) for df in (initial_df, first_df, *intermediate_dfs, second_df)
    ] == [False, False, False, True]
    assert second_df.count() == 3


@pytest.mark.usefixtures("many_tasks")
def test_medians_are_exact_for_hot_and_regular_groups(spark):
    rng = random.Random(1)
    groups = {
        f"of {size}": [float(rng.randrange(40)) for _ in range(size)]
        for size in (1, 2, 5, 60, 61)
    }
    df = make_dataframe(
        spark,
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    expected = [
        (key, x, len(values), median(values))
        for key, values in groups.items()
        for x in values
    ]
    assert row_counts(with_group_median(df, ["key"], "x", hot_rows=10)) == Counter(
        expected
    )


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_accumulate_across_partitions(spark):
    totals_df = ordering.with_running_totals(
        spark.range(200), [F.desc("id")], {"sum": F.col("id")}
    )
    values = range(199, -1, -1)
    assert set(row_counts(totals_df)) == {
        (n, running_total - n, sum(values))
        for n, running_total in zip(values, accumulate(values))
    }


@pytest.mark.usefixtures("many_tasks")
def test_write_sorted_orders_rows_across_files_by_file_name(spark, tmp_path):
    values = [None, *range(300)]
    unsorted_df = make_dataframe(
        spark, "n int", [(n,) for n in random.Random(2).sample(values, len(values))]
    )
    numbered_df = ordering.write_sorted(unsorted_df, ["n"], str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("part-*"))
    assert len(files) > 1
    assert [n for file in files for n in pq.read_table(file)["n"].to_pylist()] == values
    assert dict(numbered_df.select("row_no", "n").collect()) == dict(
        enumerate(values, start=1)
    )


@pytest.mark.parametrize("count", [3, 1200], ids=["few", "beyond_sparks_own_trimming"])
def test_returns_top_n_rows_per_group(spark, count):
    top_df = ranking.top_n_per_group(
        spark.range(3000).withColumn("odd", F.col("id") % 2), ["odd"], ["id"], count
    )
    assert set(row_counts(top_df)) == {(n, n % 2, n // 2 + 1) for n in range(2 * count)}


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((199, n) for n in range(100, 130)),
        (200, 201),
        (201, 202),
        (202, 200),
        (9, 9),
    ]
    roots_df = components.connected_components(
        make_dataframe(spark, "a int, b int", [*edges, *edges, (300, 300)])
    )
    expected = (
        dict.fromkeys(range(1, 60), 0)
        | dict.fromkeys([*range(101, 130), 199], 100)
        | {201: 200, 202: 200}
    )
    assert row_counts(roots_df) == Counter(expected.items())


def test_country_pair_aggregates_sum_across_tiles(spark):
    usd = np.random.default_rng(4).integers(0, 3, size=(30, 4))
    cells = [
        (1, f"c{country}", f"p{product}", float(n))
        for (product, country), n in np.ndenumerate(usd)
        if n
    ]
    schema_ddl = (
        "period bigint, country_un_code string, commodity_fao_code string, usd double"
    )
    df = make_dataframe(spark, schema_ddl, cells)
    tiling = country_matrix.Tiling(slices=9, bands=3)
    pairs_df = country_matrix.aggregate_country_pairs(
        df, "period", ["usd"], lambda band, m: [m[:, band].T @ m], ["dot"], tiling
    )
    assert set(row_counts(pairs_df)) == {
        (1, f"c{a}", f"c{b}", n) for (a, b), n in np.ndenumerate(usd.T @ usd)
    }


def test_stratified_sample_selects_duplicate_and_unique_rows_with_equal_probability(
    spark,
):
    rows = [
        (stratum, n if n >= 100 else 0)
        for stratum in [None, *range(29)]
        for n in range(200)
    ] + [(99, 1)] * 3
    df = make_dataframe(spark, "kind int, n int", rows)
    sample_counts = row_counts(sampling.stratified_sample(df, ["kind"], 50, seed=1))

    weights = defaultdict(float)
    for (stratum, n, _, weight), count in sample_counts.items():
        assert count <= rows.count((stratum, n))
        weights[stratum] += weight * count
    assert weights == Counter(stratum for stratum, _ in rows)
    assert sample_counts.total() == 30 * 50 + 3
    assert sum(
        count for row, count in sample_counts.items() if row[1] == 0
    ) / 1500 == pytest.approx(0.5, abs=0.04)
    assert (
        row_counts(sampling.stratified_sample(df.repartition(3), ["kind"], 50, seed=1))
        == sample_counts
    )
    assert (
        row_counts(sampling.stratified_sample(df, ["kind"], 50, seed=2))
        != sample_counts
    )
