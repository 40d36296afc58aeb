"""Monitor the revision feed: weekly counts, new unit prices and alerts on large changes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidebook.functions.dates import utc_week_start
from tidebook.models import staging
from tidebook.revisions import rules
from tidebook.schema import TRADE_KEY
from tidebook.sources.folders import workspace
from tidebook.streaming.job import LoadedValuesJob, RevisionJob
from tidebook.streaming.sinks import AppendTable, UpsertTable

LATENESS_THRESHOLD = timedelta(hours=24)
JOIN_WINDOW = timedelta(hours=1)
ALERT_FACTOR = 2

_WEEK_KEY = ["week_start", "dataset", "country_un_code"]
_WEEKLY_SCHEMA = (
    "week_start date, dataset string, country_un_code string, revisions bigint, withdrawals bigint, "
    "late_revisions bigint, last_received_at timestamp"
)
_KEY_SCHEMA = "trade_flow_code string, country_un_code string, commodity_fao_code string, trade_year bigint"
_UNIT_PRICES_SCHEMA = f"value_revision_id bigint, quantity_revision_id bigint, {_KEY_SCHEMA}, unit_price_usd_per_tonne double"
_ALERTS_SCHEMA = f"revision_id bigint, {_KEY_SCHEMA}, loaded_value_usd double, revised_value_usd double, value_ratio double"


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _stage_set_revisions(
    revisions_df: DataFrame, model: staging.StagingModel
) -> DataFrame:
    """Return the 'set' revisions of the model's dataset that pass its staging filters."""
    return model.rows(
        rules.filter_valid_revisions(revisions_df, model).where(rules.is_upsert()),
        "revision_id",
        "issued_at",
    )


class WeeklyRevisionsJob(RevisionJob):
    """Count revisions, withdrawals and late arrivals per issue week, dataset and reporter."""

    def read(self) -> DataFrame:
        return self._table().read()

    def _writer(self) -> DataStreamWriter:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("issued_at")
        weekly_df = (
            self._revisions()
            .dropDuplicates(["revision_id"])
            .withColumn("week_start", utc_week_start("issued_at"))
            .groupBy(_WEEK_KEY)
            .agg(
                F.count("*").alias("revisions"),
                F.count_if(F.col("change_kind") == rules.WITHDRAW).alias("withdrawals"),
                F.count_if(delay_micros > _to_microseconds(LATENESS_THRESHOLD)).alias(
                    "late_revisions"
                ),
                F.max("received_at").alias("last_received_at"),
            )
        )
        return weekly_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._table().upsert(batch_df)
        )

    def _table(self) -> UpsertTable:
        """Return the weekly counts table. Counts only increase, so the row with the highest count is the latest."""
        return UpsertTable(
            self.spark, f"{self.folder}/weeks", _WEEKLY_SCHEMA, _WEEK_KEY, ["revisions"]
        )


class UnitPricesJob(RevisionJob):
    """Compute a unit price for each pair of value and quantity revisions with the same key, issued at most an hour apart."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(_UNIT_PRICES_SCHEMA).parquet(
            f"{self.folder}/pairs"
        )

    def _writer(self) -> DataStreamWriter:
        revisions_df = self._revisions()
        window_micros = _to_microseconds(JOIN_WINDOW)

        def build_join_side(
            model: staging.StagingModel, measure_column: str
        ) -> DataFrame:
            return (
                _stage_set_revisions(revisions_df, model)
                .select(
                    "revision_id",
                    *TRADE_KEY,
                    measure_column,
                    F.unix_micros("issued_at").alias(f"{model.dataset}_time"),
                )
                .dropDuplicates(["revision_id"])
                .withColumnRenamed("revision_id", f"{model.dataset}_revision_id")
            )

        # Add a time bucket to the join key to reduce skew from hot keys and compare only revisions close in time.
        value_time = F.col("value_time")
        quantity_time = F.col("quantity_time")
        quantity_bucket = F.floor(quantity_time / (2 * window_micros))
        buckets = F.array(
            *[
                F.floor((value_time + offset) / (2 * window_micros))
                for offset in (-window_micros, window_micros)
            ]
        )
        values_df = build_join_side(staging.VALUES, "value_usd").withColumn(
            "slot", F.explode(buckets)
        )
        quantities_df = build_join_side(
            staging.QUANTITIES, "quantity_tonnes"
        ).withColumn("slot", quantity_bucket)
        pairs_df = values_df.join(quantities_df, [*TRADE_KEY, "slot"]).where(
            F.abs(value_time - quantity_time) <= window_micros
        )
        unit_price = (F.col("value_usd") / F.col("quantity_tonnes")).alias(
            "unit_price_usd_per_tonne"
        )
        unit_prices_df = pairs_df.select(
            "value_revision_id", "quantity_revision_id", *TRADE_KEY, unit_price
        )
        return unit_prices_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/pairs"
        )


class RevisionAlertsJob(LoadedValuesJob):
    """Emit one alert for each revision that at least doubles or halves the maximum loaded value for its key.

    The baseline is materialized once, partitioned by year, and each micro-batch joins only the years it contains. This
    is a batch join, so skewed keys can be split. Redeliveries are deduplicated by ID without reading earlier alerts.
    """

    def read(self) -> DataFrame:
        return self._table().read()

    def alerts_for(self, revisions_df: DataFrame) -> DataFrame:
        """Return the alerts triggered by the given staged value revisions."""
        years = [
            year
            for (year,) in revisions_df.select("trade_year")
            .dropna()
            .distinct()
            .collect()
        ]
        values_by_key = staging.VALUES.rows(self.raw_values).groupBy(TRADE_KEY)
        max_values_df = self._stored_once(
            "greatest", values_by_key.agg(F.max("value_usd").alias("loaded_value_usd"))
        )
        loaded_value = F.col("loaded_value_usd")
        revised_value = F.col("revised_value_usd")
        return (
            revisions_df.withColumnRenamed("value_usd", "revised_value_usd")
            .join(max_values_df.where(F.col("trade_year").isin(years)), TRADE_KEY)
            .where(
                (revised_value >= loaded_value * ALERT_FACTOR)
                | (revised_value * ALERT_FACTOR <= loaded_value)
            )
            .withColumn("value_ratio", revised_value / loaded_value)
        )

    def _writer(self) -> DataStreamWriter:
        revisions_df = _stage_set_revisions(self._revisions(), staging.VALUES).select(
            "revision_id", *TRADE_KEY, "value_usd"
        )
        return revisions_df.dropDuplicates(["revision_id"]).writeStream.foreachBatch(
            self._append
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        with workspace() as materialize:
            # A replayed batch must still be consumed, or its IDs would be missing from the deduplication state.
            revisions_df = materialize(batch_df)
            if not self._table().has_batch(batch_id):
                self._table().append(self.alerts_for(revisions_df), batch_id)

    def _table(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/alerts", _ALERTS_SCHEMA)
