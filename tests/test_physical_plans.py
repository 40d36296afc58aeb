"""Physical plan checks for the properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_reference_sql
from tests.made_up import make_dataframe, make_revision, write_snapshot
from tests.settings import scoped_settings
from tidebook import schema
from tidebook.analytics import queries as analytics
from tidebook.analytics.exports import LINE_KEY, aggregate_export_values
from tidebook.models import marts
from tidebook.models import queries as models
from tidebook.models.staging import VALUES, in_years
from tidebook.models.totals import build_preaggregated_models, matched_values
from tidebook.operators.skew import join_summary
from tidebook.quality import queries as quality
from tidebook.revisions import queries as revisions
from tidebook.revisions.rules import apply_revisions
from tidebook.serving import dashboard, questions
from tidebook.serving import queries as serving
from tidebook.sources.snapshot import Snapshot
from tidebook.streaming.monitoring import RevisionAlertsJob


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield get_physical_plan


def test_combined_mart_shuffles_each_fact_table_once_and_prunes_scans(
    spark, awkward, plan_of
):
    plan = plan_of(marts.trade_combined(Snapshot(spark, awkward).raw_tables()))
    assert (plan.count("SortMergeJoin"), plan.count("Exchange hashpartitioning")) == (
        1,
        2,
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("Not(EqualTo(status,N))") == 2
    assert "measure" not in plan


def test_joins_respect_session_broadcast_threshold(spark, awkward, plan_of):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in plan_of(
            marts.trade_combined(Snapshot(spark, awkward).raw_tables())
        )
        result_df = serving.top_exporters(spark, awkward)
        assert not re.search("Broadcast|LeftSemi", plan_of(result_df))
        assert_same_rows(result_df, run_reference_sql(awkward, "top_exporters"))


def test_trade_flow_filter_is_pushed_down_to_both_raw_scans(spark, awkward, plan_of):
    plan = plan_of(serving.top_exporters(spark, awkward))
    assert plan.count("EqualTo(trade_flow_code,E)") == 2
    assert "TakeOrderedAndProject" in plan


def test_export_line_aggregation_adds_no_extra_shuffle(spark, awkward, plan_of):
    plan = plan_of(
        aggregate_export_values(models.exports(spark, awkward), *LINE_KEY, "trade_year")
    )
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*trade_year", plan)) == 1


def test_query_on_stored_mart_prunes_year_partitions(spark, tmp_path, plan_of):
    mart_df = models.mart_trade_combined(
        spark, write_snapshot(tmp_path, ["E 001 F1 2020 A 1"])
    )
    plan = plan_of(questions.top_commodities(marts.filter_trusted(mart_df), 2020, 10))
    assert re.search(r"PartitionFilters: \[[^]]*= 2020", plan)


def test_quality_reports_scan_each_fact_table_once(spark, awkward, plan_of):
    raw_tables = Snapshot(spark, awkward).raw_tables()
    assert sorted(
        re.findall(r"raw_trade_(\w+)", plan_of(matched_values(raw_tables)))
    ) == ["quantity", "value"]
    reports = [
        quality.mart_dictionary(spark, awkward),
        quality.mart_reconciliation(spark, awkward),
    ]
    assert not any(
        "raw_trade" in plan_of(df)
        for df in [*build_preaggregated_models(raw_tables).values(), *reports]
    )


def test_revisions_join_and_rebuild_only_affected_years(spark, awkward, plan_of):
    raw_tables = Snapshot(spark, awkward).raw_tables()
    revisions_df = make_dataframe(
        spark,
        schema.REVISIONS,
        [make_revision(1, "value", "E 001 F1 2020 A 5", issued=1)],
    )
    passthrough_plan, join_plan = plan_of(
        apply_revisions(raw_tables.value, revisions_df)
    ).split("LeftAnti")
    assert (
        "NOT Contains(period" in passthrough_plan and "Exchange" not in passthrough_plan
    )
    assert "Contains(period" in join_plan
    rebuild_plan = plan_of(marts.trade_combined(raw_tables.where(in_years([2020]))))
    assert (
        len(
            re.findall(
                r"PushedFilters: \[[^]]*StringContains\(period,2020\)", rebuild_plan
            )
        )
        == 2
    )


def test_alert_batch_prunes_year_partitions_of_stored_values(
    spark, awkward, tmp_path, plan_of
):
    job = RevisionAlertsJob(
        spark,
        "unused",
        str(tmp_path),
        Snapshot(spark, awkward).table("raw_trade_value"),
    )
    revisions_df = make_dataframe(
        spark,
        schema.REVISIONS,
        [make_revision(1, "value", "E 001 F1 2020 A 5", issued=1)],
    )
    plan = plan_of(job.alerts_for(VALUES.rows(revisions_df, "revision_id")))
    assert re.search(r"PartitionFilters: \[[^]]*= 2020", plan)
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        analytics.comparative_advantage,
        analytics.fill_missing_tonnes,
        analytics.price_year_on_year,
        quality.raw_column_profile,
        revisions.exports_as_known,
        lambda spark, snapshot_dir: dashboard.preview_sample(
            models.trusted_rows(spark, snapshot_dir), size=100, seed=1
        ),
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_stages(
    spark, awkward, plan_of, query
):
    assert not re.search(
        "EvalPython|Cartesian|NestedLoop|SinglePartition",
        plan_of(query(spark, awkward)),
    )


def test_join_summary_allows_aqe_to_split_skewed_partitions(spark, plan_of):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(0, 20_000, numPartitions=8).withColumn(
        "key", F.greatest(F.col("id") % 100, F.lit(80))
    )
    with scoped_settings(spark, settings):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in plan_of(joined_df)
