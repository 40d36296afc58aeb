"""Data quality tests and reports over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.models import staging
from tidebook.models.totals import build_preaggregated_models
from tidebook.operators.combine import stack
from tidebook.plans.load import read_extract
from tidebook.quality import dictionary, figures, intake, repair, rules
from tidebook.schema import MARTS, RAW_TABLES
from tidebook.sources import layouts
from tidebook.sources.folders import materialize
from tidebook.sources.snapshot import Snapshot
from tidebook.sources.warehouse import Warehouse


def _read_staged_values(spark: SparkSession, folder: str) -> DataFrame:
    return staging.VALUES.rows(Snapshot(spark, folder).table("raw_trade_value"))


def _read_staged_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return staging.QUANTITIES.rows(Snapshot(spark, folder).table("raw_trade_quantity"))


def _build_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    models = build_preaggregated_models(Snapshot(spark, folder).raw_tables())
    return {name: models[name] for name in MARTS}


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the data quality tests on the three marts and return the failing row count per test."""
    return rules.run_tests(_build_marts(spark, folder)).to_frame(spark)


def dq_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the mart rows that fail each test, so that they can be traced and fixed."""
    failing_df = rules.failing_rows(_build_marts(spark, folder))
    return Warehouse.sandbox(spark).mart("failing_rows").replace(failing_df).read()


def mart_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type, description, lineage, tests and null count of every mart column."""
    return dictionary.build_data_dictionary(_build_marts(spark, folder))


def ingest_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report per release file what a load would skip, pad or reject, and quarantine records with extra fields."""
    snapshot = Snapshot(spark, folder)
    records = {
        f"{extract.name}_files": snapshot.records(extract)
        for extract in layouts.EXTRACTS
    }
    report_df = intake.audit_files(
        records, Warehouse.sandbox(spark).raw("quarantined_records")
    )
    return report_df.withColumnRenamed("file", "file_id")


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the four raw tables."""
    return intake.profile_columns(
        {name: Snapshot(spark, folder).table(name) for name in RAW_TABLES}
    )


def staging_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows kept or dropped in staging per reporter, and quarantine the dropped rows with the reason."""
    raw_datasets = {
        model.dataset: Snapshot(spark, folder).table(model.source)
        for model in staging.MODELS
    }
    return intake.audit_staging(
        raw_datasets, Warehouse.sandbox(spark).staging("quarantined_figures")
    )


def repair_raw_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Write copies of both raw trade tables with malformed codes and numbers repaired, and return their union."""
    tables = repair.store_repaired(Snapshot(spark, folder).sandbox(*RAW_TABLES))
    return stack(
        table.read().select(F.lit(dataset).alias("dataset"), "*")
        for dataset, table in tables.items()
    )


def duplicate_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate trade keys and measure how much the resulting join fan-out inflates the marts."""
    return figures.find_duplicate_keys(
        _read_staged_values(spark, folder), _read_staged_quantities(spark, folder)
    )


def lookup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find referenced country and commodity codes that are missing, duplicated or unnamed in their lookup table."""
    raw_tables = Snapshot(spark, folder).raw_tables()
    return figures.find_lookup_issues(
        staging.VALUES.rows(raw_tables.value), raw_tables.country, raw_tables.commodity
    )


def value_quantity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many trade keys have both a value and a quantity, by reporter and year."""
    return figures.coverage(
        _read_staged_values(spark, folder), _read_staged_quantities(spark, folder)
    )


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each year's export value across staging and the three marts."""
    models = build_preaggregated_models(Snapshot(spark, folder).raw_tables())
    return figures.reconcile_exports(models[staging.VALUES.name], models)


def quality_flag_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each reporter's yearly trade by quality flag: official, estimated or other."""
    return figures.compute_flag_distribution(_read_staged_values(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing years within each reporter's series, which would distort trends."""
    return figures.find_year_gaps(_read_staged_values(spark, folder))


def release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the trade keys that the release's value files would add, remove or change, without loading them."""
    with Snapshot(spark, folder).release(layouts.VALUE) as release:
        incoming_df = staging.VALUES.rows(read_extract(spark, release, layouts.VALUE))
        return materialize(
            figures.diff_staged_values(_read_staged_values(spark, folder), incoming_df)
        )
