"""Tests for atomic table updates and the session-configured scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import row_counts
from tests.made_up import make_dataframe
from tidebook.sources import folders
from tidebook.streaming.sinks import UpsertTable

SCHEMA = "trade_year bigint, note string"
OLD_ROW_COUNTS = {
    (2019, "old"): 1,
    (2020, "old"): 1,
    (2021, "old"): 1,
    (None, "old"): 1,
}


@pytest.fixture(params=[False, True], ids=["plain", "by_year"])
def table(request, spark, warehouse):
    return warehouse.staging(
        "notes", StructType.fromDDL(SCHEMA), request.param
    ).replace(make_dataframe(spark, SCHEMA, OLD_ROW_COUNTS))


def test_replace_supports_query_reading_from_same_table(table):
    table.replace(
        table.read().where("trade_year = 2020").withColumn("note", F.lit("new"))
    )
    assert row_counts(table.read()) == {(2020, "new"): 1}
    assert len(table.superseded_folders()) == 1


def test_failed_write_preserves_existing_rows_in_current_and_fresh_catalog(
    spark, table
):
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            table.read().withColumn("note", F.raise_error(F.col("note")).cast("string"))
        )
    assert row_counts(table.read()) == OLD_ROW_COUNTS
    spark.sql(f"DROP TABLE {table.full_name}")
    assert row_counts(table.read()) == OLD_ROW_COUNTS


def test_only_latest_version_can_be_resumed(spark, table):
    table.replace(make_dataframe(spark, SCHEMA, []), "first")
    assert table.resume("first")
    table.replace(make_dataframe(spark, SCHEMA, OLD_ROW_COUNTS), "second")
    assert not table.resume("first")
    assert not table.resume("")


@pytest.mark.parametrize("table", [True], indirect=True)
def test_replace_years_clears_target_partitions_without_new_rows_and_preserves_others(
    spark, table
):
    unaffected_files = {
        path
        for path in table.read().inputFiles()
        if "=2020" not in path and "=2021" not in path
    }
    table.replace_years(
        make_dataframe(spark, SCHEMA, [(2019, "new"), (2020, "new"), (2022, "new")]),
        range(2020, 2024),
    )
    assert set(row_counts(table.read())) == {
        (None, "old"),
        (2019, "old"),
        (2020, "new"),
        (2022, "new"),
    }
    assert len(unaffected_files) == 2
    assert unaffected_files < set(table.read().inputFiles())


@pytest.mark.parametrize("table", [False], indirect=True)
def test_replace_years_rejects_unpartitioned_table(table):
    with pytest.raises(ValueError, match="partition per year"):
        table.replace_years(table.read(), [2020])


def test_schema_change_is_allowed_for_report_table_but_rejected_for_managed_table(
    spark, warehouse
):
    report_table = (
        warehouse.mart("report")
        .replace(spark.range(1))
        .replace(make_dataframe(spark, SCHEMA, OLD_ROW_COUNTS))
    )
    assert row_counts(report_table.read()) == OLD_ROW_COUNTS

    managed_table = warehouse.mart("managed")
    spark.range(1).write.saveAsTable(managed_table.full_name)
    with pytest.raises(ValueError, match="would delete its files"):
        managed_table.replace(make_dataframe(spark, SCHEMA, OLD_ROW_COUNTS))


def test_scratch_space_uses_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in folders.materialize(spark.range(3)).inputFiles()
    )
    with folders.temporary_folder(spark, "trial") as temp_dir:
        path = Path(temp_dir.removeprefix("file:"))
        assert path.is_dir()
    assert not path.exists()
    assert path.parent.samefile(checkpoint_dir)


def test_scratch_space_on_cluster_requires_shared_checkpoint_directory():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=fake_context), "trial"
        )


def test_upsert_table_keeps_highest_version_per_key_across_compactions(spark, tmp_path):
    schema_ddl = "name string, version int"
    table = UpsertTable(
        spark, str(tmp_path), schema_ddl, ["name"], ["version"], fold_after=2
    )
    assert table.read().isEmpty()
    for batch in ([("a", 2), (None, 1)], [("a", 1), ("b", 1)], [(None, 3)], [("b", 2)]):
        table.upsert(make_dataframe(spark, schema_ddl, batch))
    assert row_counts(table.read()) == {("a", 2): 1, ("b", 2): 1, (None, 3): 1}
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
