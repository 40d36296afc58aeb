"""Forecast export values for each country and commodity.

Individual series are too short and noisy to fit separately, so a pooled ridge regression is trained on the history
of all series. For each forecast horizon, it estimates how far the latest value reverts to the series' moving
averages and how much of the trend persists.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.analytics.exports import LINE_KEY
from tidebook.functions.columns import zero_if_null, all_not_null, yearly_window
from tidebook.learning.scale import safe_exp, log_error

MIN_YEARS = 5

# Decay factor of each moving average: the weight of a year relative to the following year.
_DECAYS = (0.6, 0.9, 1.0)
# Added to the years' sum of squares to shrink the slope of short series.
_SLOPE_DAMPING = 100.0
# Shrinks the coefficients towards 0, so with little training data the forecast falls back to the latest value.
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class ForecastModel:
    """Regression coefficients keyed by forecast horizon, in years after `last_year`."""

    last_year: int
    coefficients: Mapping[int, list[float]]


def fit(series: DataFrame, last_year: int, horizon: int) -> ForecastModel:
    """Fit on the yearly `export_value_usd` of all series up to `last_year`, summing the normal equations in one pass."""
    window = yearly_window(*LINE_KEY)
    features_df, feature_cols = _with_features(series, last_year)
    horizons = range(1, horizon + 1)
    targets = F.array(
        [
            F.max("log_usd").over(window.rangeBetween(h, h)) - F.col("log_usd")
            for h in horizons
        ]
    )
    training_df = (
        features_df.withColumn("changes", targets)
        .where(F.col("years_seen") >= MIN_YEARS)
        .select(*feature_cols, F.posexplode("changes").alias("step", "change"))
        .where(all_not_null("change"))
    )
    equations = F.array(
        [
            F.array([F.expr(f"sum({a} * {b})") for b in (*feature_cols, "change")])
            for a in feature_cols
        ]
    )
    coefficients = {h: [0.0] * len(feature_cols) for h in horizons}
    for step, sums in training_df.groupBy("step").agg(equations).collect():
        sums = np.array(sums)
        coefficients[step + 1] = np.linalg.solve(
            sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(feature_cols)), sums[:, -1]
        ).tolist()
    return ForecastModel(last_year, coefficients)


def predict(series: DataFrame, model: ForecastModel) -> DataFrame:
    """Forecast each series that has at least `MIN_YEARS` of history and exports in the model's last year.

    The result includes `forecast_usd`, that year's value as `latest_usd`, and `actual_usd` where `series` has one.
    """
    features_df, feature_cols = _with_features(series, model.last_year)

    def build_forecast(horizon: int) -> Column:
        change = sum(
            F.col(name) * coef
            for name, coef in zip(
                feature_cols, model.coefficients[horizon], strict=True
            )
        )
        year = F.col("trade_year") + horizon
        return F.struct(
            year.alias("trade_year"),
            safe_exp(F.col("log_usd") + change).alias("forecast_usd"),
        )

    return (
        features_df.where(
            (F.col("trade_year") == model.last_year)
            & (F.col("years_seen") >= MIN_YEARS)
        )
        .select(
            *LINE_KEY,
            F.col("export_value_usd").alias("latest_usd"),
            F.inline(
                F.array([build_forecast(horizon) for horizon in model.coefficients])
            ),
        )
        .join(
            series.withColumnRenamed("export_value_usd", "actual_usd"),
            [*LINE_KEY, "trade_year"],
            "left",
        )
    )


def accuracy(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of a naive last-value baseline."""
    actual = F.col("actual_usd")
    return forecasts.agg(
        F.count(actual).alias("tested_rows"),
        F.avg(log_error(F.col("forecast_usd"), actual)).alias("model_error"),
        F.avg(log_error(F.col("latest_usd"), actual)).alias("baseline_error"),
    )


def _with_features(series: DataFrame, last_year: int) -> tuple[DataFrame, list[str]]:
    """Return the rows up to `last_year` with expanding-window features added, and the feature column names."""
    window = yearly_window(*LINE_KEY).rowsBetween(Window.unboundedPreceding, 0)
    log_usd = F.col("log_usd")
    time = F.col("trade_year").cast("double") - last_year
    features = {"constant": F.lit(1.0)}
    for i, decay in enumerate(_DECAYS):
        weight = F.pow(F.lit(decay), -time)
        moving_avg = F.try_divide(
            F.sum(weight * log_usd).over(window), F.sum(weight).over(window)
        )
        features[f"gap_{i}"] = zero_if_null(moving_avg - log_usd)
    features["slope"] = F.regr_sxy(log_usd, time).over(window) / (
        F.regr_sxx(log_usd, time).over(window) + _SLOPE_DAMPING
    )
    history = series.where(F.col("trade_year") <= last_year).withColumn(
        "log_usd", F.log("export_value_usd")
    )
    return history.withColumns(
        {**features, "years_seen": F.count("*").over(window)}
    ), list(features)
