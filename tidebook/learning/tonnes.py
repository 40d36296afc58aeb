"""Estimate a trade record's weight in tonnes from its value by modelling the unit price.

The log price is additive: a global intercept with a yearly trend, a commodity effect, and an effect per reporter
and flow. The model grows with the number of commodities, so it is stored as a table and applied with joins.
Codes not seen in training get an effect of 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.columns import zero_if_null, all_not_null
from tidebook.learning.scale import clip, safe_exp, log_error
from tidebook.operators.combine import stack
from tidebook.operators.skew import join_summary
from tidebook.session import create_report_df
from tidebook.sources.folders import materialize

_EFFECT_KEYS = {
    "commodity": ["commodity_fao_code"],
    "reporter": ["trade_flow_code", "country_un_code"],
}

# Unit errors distort prices by powers of ten. Clip log residuals to this bound to limit their impact on an effect.
_MAX_RESIDUAL = 1.0
# Commodity prices drift, so the final adjustment weights each year by this factor relative to the following year.
_DECAY = 0.5
# Shrinkage prior: the number of zero-residual pseudo-observations added to every effect.
_PRIOR_ROWS = 0.5


def is_training_row(last_year: int) -> Column:
    """Return a predicate matching records up to `last_year` with a non-null `quantity_tonnes`."""
    return (F.col("trade_year") <= last_year) & all_not_null("quantity_tonnes")


def fit(records: DataFrame, last_year: int) -> DataFrame:
    """Fit the model on the training rows of `records`, and return it as rows of `term`, key columns and `effect`."""
    log_price = F.col("log_price")
    residual = F.col("residual")
    time = _years_since(last_year)
    training_df = records.where(is_training_row(last_year))
    training_df = training_df.withColumn(
        "log_price", F.log("value_usd") - F.log("quantity_tonnes")
    )

    # Average per commodity and year first, so that a heavily repeated key cannot bias the trend.
    yearly_prices = materialize(
        training_df.groupBy("commodity_fao_code", "trade_year").agg(
            F.avg(log_price).alias("log_price")
        )
    )
    slope = zero_if_null(F.regr_slope(log_price, time))
    level, drift = yearly_prices.agg(
        zero_if_null(F.avg(log_price) - slope * F.avg(time)), slope
    ).first()
    detrended = log_price - level - drift * time

    long_run = materialize(
        yearly_prices.groupBy(_EFFECT_KEYS["commodity"]).agg(
            _shrunk_mean(detrended).alias("long_run")
        )
    )
    residuals_df = training_df.join(long_run, _EFFECT_KEYS["commodity"]).withColumn(
        "residual", detrended - F.col("long_run")
    )
    reporter_effects = materialize(
        residuals_df.groupBy(_EFFECT_KEYS["reporter"]).agg(
            _shrunk_mean(clip(residual, _MAX_RESIDUAL)).alias("effect")
        )
    )
    recency_adjustment = _shrunk_mean(
        clip(residual - F.col("effect"), _MAX_RESIDUAL), F.pow(F.lit(_DECAY), -time)
    )
    commodity_effects = (
        residuals_df.join(reporter_effects, _EFFECT_KEYS["reporter"])
        .groupBy(_EFFECT_KEYS["commodity"])
        .agg((F.max("long_run") + recency_adjustment).alias("effect"))
    )
    global_terms = {"level": level, "drift": drift, "last_year": float(last_year)}
    return stack(
        [
            create_report_df(
                records.sparkSession, global_terms.items(), "term string, effect double"
            ),
            training_df.agg(
                F.lit("median").alias("term"),
                zero_if_null(F.percentile_approx(log_price, 0.5)).alias("effect"),
            ),
            reporter_effects.withColumn("term", F.lit("reporter")),
            commodity_effects.withColumn("term", F.lit("commodity")),
        ]
    )


def estimate(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add `estimated_tonnes`, and `baseline_tonnes` based on the median price of the training rows."""
    global_terms = dict(
        model.where(~F.col("term").isin(*_EFFECT_KEYS))
        .select("term", "effect")
        .collect()
    )
    log_price = global_terms["level"] + global_terms["drift"] * _years_since(
        global_terms["last_year"]
    )
    joined = records
    for term, keys in _EFFECT_KEYS.items():
        effects = model.where(F.col("term") == term).select(
            *keys, F.col("effect").alias(term)
        )
        joined = join_summary(joined, effects, keys, "left")
        log_price += zero_if_null(F.col(term))
    return joined.select(
        *records.columns,
        safe_exp(F.log("value_usd") - log_price).alias("estimated_tonnes"),
        safe_exp(F.log("value_usd") - global_terms["median"]).alias("baseline_tonnes"),
    )


def accuracy(estimates: DataFrame) -> DataFrame:
    """Return one row with the median absolute log error of the model and baseline, over records with known tonnes."""
    actual = F.col("quantity_tonnes")
    return estimates.agg(
        F.count(actual).alias("tested_rows"),
        F.percentile_approx(log_error(F.col("estimated_tonnes"), actual), 0.5).alias(
            "model_error"
        ),
        F.percentile_approx(log_error(F.col("baseline_tonnes"), actual), 0.5).alias(
            "baseline_error"
        ),
    )


def _years_since(year: float) -> Column:
    return F.col("trade_year").cast("double") - year


def _shrunk_mean(residual: Column, weight: Column | float = 1.0) -> Column:
    """Return the weighted mean of the residuals, shrunk towards 0 for small samples."""
    return F.sum(residual * weight) / (F.sum(F.lit(weight)) + _PRIOR_ROWS)
