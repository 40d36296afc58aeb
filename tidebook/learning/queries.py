"""Train and apply the models on a snapshot folder. Models, results and metrics are written to a sandbox warehouse."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.analytics.exports import LINE_KEY, aggregate_export_values
from tidebook.functions.columns import all_not_null
from tidebook.learning import forecast, opportunities, segments, species, tonnes
from tidebook.models.marts import select_commodity_names, select_country_names
from tidebook.models.queries import exports, trusted_rows
from tidebook.models.staging import trusted_exports
from tidebook.operators.skew import join_summary
from tidebook.schema import TRADE_KEY
from tidebook.sources.folders import materialize
from tidebook.sources.snapshot import Snapshot
from tidebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _store_with_accuracy(
    warehouse: Warehouse,
    name: str,
    predictions: DataFrame,
    accuracy_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Store a model's predictions, then write its accuracy metrics to the table `<name>_accuracy` and log them."""
    stored = warehouse.mart(name).replace(predictions).read()
    metrics_table = warehouse.mart(f"{name}_accuracy").replace(accuracy_fn(stored))
    log.info("%s: %s", name, metrics_table.read().first().asDict())
    return stored


def export_forecast(
    spark: SparkSession, folder: str, last_year: int = 2020, horizon: int = 3
) -> DataFrame:
    """Forecast each export series from its history up to `last_year`, and evaluate on the later years."""
    series = materialize(
        aggregate_export_values(exports(spark, folder), *LINE_KEY, "trade_year")
    )
    forecasts = forecast.predict(series, forecast.fit(series, last_year, horizon))
    stored = _store_with_accuracy(
        Warehouse.sandbox(spark), "export_forecast", forecasts, forecast.accuracy
    )
    return stored.select(*LINE_KEY, "trade_year", "actual_usd", "forecast_usd")


def tonnes_estimator(
    spark: SparkSession, folder: str, last_year: int = 2020
) -> DataFrame:
    """Train on records up to `last_year`, and estimate tonnes for later records and those with no quantity."""
    warehouse = Warehouse.sandbox(spark)
    valid_rows = trusted_rows(spark, folder).where(all_not_null(*TRADE_KEY))
    records = materialize(valid_rows.select(*TRADE_KEY, "value_usd", "quantity_tonnes"))
    model = warehouse.mart("tonnes_model").replace(tonnes.fit(records, last_year))
    estimates = tonnes.estimate(
        records.where(~tonnes.is_training_row(last_year)), model.read()
    )
    return _store_with_accuracy(
        warehouse, "tonnes_estimates", estimates, tonnes.accuracy
    ).drop("baseline_tonnes")


def exporter_segments(
    spark: SparkSession, folder: str, count: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster the countries' yearly export profiles by species group, and store each segment's centroid."""
    segmentation = segments.segment(
        exports(spark, folder, "isscaap_group"), count, seed
    )
    Warehouse.sandbox(spark).mart("segment_profiles").replace(segmentation.means)
    return segmentation.members


def species_group_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each commodity's species group from its name, to impute missing groups and flag suspect labels."""
    predictions = species.predict_groups(Snapshot(spark, folder).table("ref_commodity"))
    return _store_with_accuracy(
        Warehouse.sandbox(spark), "predicted_groups", predictions, species.accuracy
    )


def export_opportunities(
    spark: SparkSession, folder: str, count: int = 10, last_year: int | None = None
) -> DataFrame:
    """Recommend commodities that a country has never exported but similar countries have.

    Only countries and commodities named in the reference tables are included. If `last_year` is set, later exports
    are held out so that the recommendations can be evaluated against them.
    """
    raw = Snapshot(spark, folder).raw_tables()
    export_lines = trusted_exports(raw.value)
    if last_year is not None:
        export_lines = export_lines.where(F.col("trade_year") <= last_year)
    name_lookups = {
        key: lookup.where(all_not_null(key, name_col))
        .groupBy(key)
        .agg(F.min(name_col).alias(name_col))
        for key, name_col, lookup in (
            ("country_un_code", "country_name", select_country_names(raw.country)),
            (
                "commodity_fao_code",
                "commodity_name",
                select_commodity_names(raw.commodity),
            ),
        )
    }
    for key, lookup in name_lookups.items():
        export_lines = join_summary(export_lines, lookup, [key], "left_semi")
    recommendations = opportunities.recommend(export_lines, count)
    for key, lookup in name_lookups.items():
        recommendations = recommendations.join(lookup, key)
    return recommendations.select(
        *LINE_KEY, "country_name", "commodity_name", "score", "exporter_count", "place"
    )
