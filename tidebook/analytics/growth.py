"""Export growth decomposition, trend fitting and survival analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.analytics.exports import LINE_KEY, aggregate_export_values
from tidebook.functions.columns import (
    is_export,
    zero_if_null,
    all_not_null,
    sum_where,
    yearly_window,
)
from tidebook.sources.folders import materialize

MIN_YEARS = 5


def decompose_growth(trade_df: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Decompose each country's export growth into price, volume, new-commodity and dropped-commodity effects."""
    year = F.col("trade_year")
    commodity_totals_df = (
        trade_df.where(is_export() & year.isin(start_year, end_year))
        .where(all_not_null("country_name", "commodity_fao_code", "quantity_tonnes"))
        .groupBy("country_name", "commodity_fao_code")
        .agg(
            sum_where(year == start_year).alias("old_usd"),
            sum_where(year == end_year).alias("usd"),
            sum_where(year == start_year, "quantity_tonnes").alias("old_tonnes"),
            sum_where(year == end_year, "quantity_tonnes").alias("tonnes"),
        )
    )
    start_usd, end_usd, start_tonnes, end_tonnes = map(
        F.col, ("old_usd", "usd", "old_tonnes", "tonnes")
    )
    start_price = start_usd / start_tonnes
    components = {
        "start_usd": start_usd,
        "end_usd": end_usd,
        "price_effect_usd": (end_usd / end_tonnes - start_price) * end_tonnes,
        "volume_effect_usd": (end_tonnes - start_tonnes) * start_price,
        "new_usd": F.when(start_usd.isNull(), end_usd),
        "dropped_usd": F.when(end_usd.isNull(), start_usd),
    }
    agg_exprs = [
        zero_if_null(F.sum(component)).alias(name)
        for name, component in components.items()
    ]
    return commodity_totals_df.groupBy("country_name").agg(*agg_exprs)


def fit_trends(trade_df: DataFrame, min_years: int = MIN_YEARS) -> DataFrame:
    """Fit a log-linear least-squares trend to each country-commodity pair with at least `min_years` of exports.

    The result includes the annual growth factor and the fitted value for the pair's last year.
    """
    log_usd = F.log("export_value_usd")
    year = F.col("trade_year")
    slope = F.regr_slope(log_usd, year)
    return (
        aggregate_export_values(trade_df, *LINE_KEY, "trade_year")
        .groupBy(LINE_KEY)
        .agg(
            F.count("*").alias("year_count"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.exp(slope).alias("yearly_factor"),
            F.exp(F.avg(log_usd) + slope * (F.max(year) - F.avg(year))).alias(
                "fitted_last_usd"
            ),
        )
        .where(F.col("year_count") >= min_years)
    )


def survival(trade_df: DataFrame) -> DataFrame:
    """Estimate each country's Kaplan-Meier survival curve for new export spells.

    A spell is a run of consecutive years in which a country exports a commodity. Spells active in the first year of
    the data are left-censored and excluded. Spells that reach the last year are right-censored and count as at risk
    for their observed duration.
    """
    spells_df = materialize(_count_spells(trade_df))
    earliest_year, latest_year = spells_df.agg(
        F.min("first_year"), F.max("last_year")
    ).first()
    durations_df = (
        spells_df.where(F.col("first_year") > F.lit(earliest_year))
        .groupBy(
            "country_un_code",
            (F.col("last_year") - F.col("first_year") + 1).alias("spell_years"),
        )
        .agg(
            F.sum("count").alias("spells"),
            F.sum(
                F.when(
                    F.col("last_year") < F.lit(latest_year), F.col("count")
                ).otherwise(0)
            ).alias("ended"),
        )
    )
    country_window = Window.partitionBy("country_un_code")
    at_risk = F.sum("spells").over(country_window.orderBy(F.desc("spell_years")))
    survival_probability = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        country_window.orderBy("spell_years")
    )
    return durations_df.select(
        "country_un_code", "spell_years", at_risk.alias("at_risk"), "ended"
    ).withColumn("survival", survival_probability)


def _count_spells(trade_df: DataFrame) -> DataFrame:
    """Count export spells by country, first year and last year.

    Uses the gaps-and-islands technique: year minus row number is constant within a run of consecutive years.
    """
    years_df = (
        trade_df.where(is_export() & all_not_null(*LINE_KEY, "trade_year"))
        .select(*LINE_KEY, "trade_year")
        .distinct()
    )
    row_number = F.row_number().over(yearly_window(*LINE_KEY))
    return (
        years_df.withColumn("spell", F.col("trade_year") - (row_number - 1))
        .groupBy(*LINE_KEY, "spell")
        .agg(
            F.min("trade_year").alias("first_year"),
            F.max("trade_year").alias("last_year"),
        )
        .groupBy("country_un_code", "first_year", "last_year")
        .count()
    )
