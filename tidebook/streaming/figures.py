"""Streaming jobs that maintain the latest revision of each figure and the resulting export totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidebook.functions.columns import is_export
from tidebook.models import staging
from tidebook.operators.combine import stack
from tidebook.operators.skew import join_summary
from tidebook.revisions import rules
from tidebook.schema import RAW_KEY
from tidebook.streaming.job import LoadedValuesJob, RevisionJob
from tidebook.streaming.sinks import UpsertTable

_LATEST_SCHEMA = (
    "dataset string, trade_flow_code string, country_un_code string, commodity_fao_code string, period string, "
    "revision_id bigint, change_kind string, status string, value string, issued_at timestamp"
)
_TOTALS_SCHEMA = "country_un_code string, trade_year bigint, row_count bigint, export_value_usd double, batch_id bigint"
_GROUP_KEY = ["country_un_code", "trade_year"]
_INITIAL_LOAD_BATCH_ID = -1


def _latest_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{folder}/latest", _LATEST_SCHEMA, rules.FIGURE_KEY, rules.PRECEDENCE
    )


class LatestFiguresJob(RevisionJob):
    """Maintain the latest revision per figure. Withdrawals are kept as tombstones, so a late 'set' cannot undo them.

    The sink resolves conflicts by precedence, so the job is stateless and independent of arrival order.
    """

    def read(self) -> DataFrame:
        return _latest_table(self.spark, self.folder).read()

    def _writer(self) -> DataStreamWriter:
        table = _latest_table(self.spark, self.folder)
        return rules.filter_valid_revisions(self._revisions()).writeStream.foreachBatch(
            lambda batch_df, _: table.upsert(rules.get_latest_revisions(batch_df))
        )


class ExportTotalsJob(LoadedValuesJob):
    """Maintain trusted export totals per reporter and year as revisions replace or withdraw loaded figures.

    Each micro-batch recomputes only the affected reporters and years, from the baseline rows for those years and
    the latest revisions. No deltas are applied, so retries and rounding errors cannot cause totals to drift.
    """

    def read(self) -> DataFrame:
        return self._totals().read().where(F.col("row_count") > 0).drop("batch_id")

    def _writer(self) -> DataStreamWriter:
        baseline_df = self._loaded()
        if not self._totals().is_stored():
            self._store_totals(baseline_df, _INITIAL_LOAD_BATCH_ID)
        revisions_df = rules.filter_valid_revisions(
            self._revisions(), staging.VALUES
        ).where(is_export())
        return revisions_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._update(baseline_df, batch_df, batch_id)
        )

    def _loaded(self) -> DataFrame:
        """Return the loaded exports, materialized on the first run so that all totals share the same baseline."""
        exports_df = staging.trusted_exports(self.raw_values, "period").select(
            *RAW_KEY, "trade_year", "value_usd"
        )
        return self._stored_once("loaded", exports_df)

    def _update(
        self, baseline_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        latest_table = _latest_table(self.spark, self.folder)
        latest_table.upsert(rules.get_latest_revisions(batch_df))
        is_affected_year = F.col("trade_year").isin(rules.get_affected_years(batch_df))

        def filter_affected_years(revisions_df: DataFrame) -> DataFrame:
            return revisions_df.withColumn("trade_year", F.expr(staging.YEAR)).where(
                is_affected_year
            )

        affected_groups_df = (
            filter_affected_years(batch_df).select(_GROUP_KEY).distinct()
        )
        latest_df = join_summary(
            filter_affected_years(latest_table.read()),
            affected_groups_df,
            _GROUP_KEY,
            "left_semi",
        )
        affected_baseline_df = join_summary(
            baseline_df.where(is_affected_year),
            affected_groups_df,
            _GROUP_KEY,
            "left_semi",
        )
        unrevised_df = join_summary(
            affected_baseline_df, latest_df.select(RAW_KEY), RAW_KEY, "left_anti"
        )
        revised_df = staging.trusted_exports(latest_df.where(rules.is_upsert()))
        # Union in the affected groups so that a group that lost its last row is upserted with a count of 0.
        self._store_totals(
            stack([unrevised_df, revised_df, affected_groups_df]), batch_id
        )

    def _store_totals(self, exports_df: DataFrame, batch_id: int) -> None:
        totals_df = exports_df.groupBy(_GROUP_KEY).agg(
            F.count("value_usd").alias("row_count"),
            F.sum("value_usd").alias("export_value_usd"),
        )
        self._totals().upsert(
            totals_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def _totals(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/totals",
            _TOTALS_SCHEMA,
            _GROUP_KEY,
            ["batch_id"],
        )
