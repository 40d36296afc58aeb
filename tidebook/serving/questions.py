"""Common analyst queries, parameterized by product, country and year.

Each takes `trade`: either `marts.filter_trusted` applied to the stored wide mart, or `totals.trade_totals`.
A product is a keyword matched case-insensitively within the commodity name. Codes that share a name are
aggregated together, and ties are broken by name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.columns import (
    flow_is,
    is_export,
    desc_rounded,
    name_contains,
    zero_if_null,
    all_not_null,
    sum_where,
    weighted_price,
)
from tidebook.models.marts import continents
from tidebook.operators.ranking import top_n, top_n_per_group
from tidebook.schema import IMPORT


def _in_year(year: int) -> Column:
    return F.col("trade_year") == year


def _top_by_value(exports: DataFrame, group_col: str, n: int) -> DataFrame:
    totals = (
        exports.where(all_not_null(group_col))
        .groupBy(group_col)
        .agg(F.sum("value_usd").alias("export_value_usd"))
    )
    return top_n(totals, [desc_rounded("export_value_usd"), group_col], n).select(
        group_col, "place", "export_value_usd"
    )


def _exports_in_two_years(
    trade: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    return (
        trade.where(
            is_export()
            & all_not_null("country_name")
            & F.col("trade_year").isin(start_year, end_year)
        )
        .groupBy("country_name")
        .agg(
            sum_where(_in_year(start_year)).alias("start_value_usd"),
            sum_where(_in_year(end_year)).alias("end_value_usd"),
        )
    )


def top_exporters(trade: DataFrame, product: str, year: int, n: int) -> DataFrame:
    """Return the top `n` countries by export value for a product and year."""
    return _top_by_value(
        trade.where(is_export() & _in_year(year) & name_contains(product)),
        "country_name",
        n,
    )


def top_commodities(trade: DataFrame, year: int, n: int) -> DataFrame:
    """Return the top `n` commodities by export value for a year."""
    return _top_by_value(trade.where(is_export() & _in_year(year)), "commodity_name", n)


def top_commodity_by_volume(trade: DataFrame, country: str | None = None) -> DataFrame:
    """Return each country's top commodity by tonnes exported across all years, optionally filtered to `country`."""
    exports = trade.where(
        is_export() & all_not_null("country_name", "commodity_name", "quantity_tonnes")
    )
    if country is not None:
        exports = exports.where(F.col("country_name") == country)
    totals = exports.groupBy("country_name", "commodity_name").agg(
        F.sum("quantity_tonnes").alias("export_tonnes")
    )
    return top_n_per_group(
        totals, ["country_name"], [desc_rounded("export_tonnes"), "commodity_name"], 1
    ).drop("place")


def price_by_year(trade: DataFrame, product: str, start_year: int) -> DataFrame:
    """Return a product's yearly world price per tonne from `start_year` onward, across all trade flows."""
    return (
        trade.where(
            (F.col("trade_year") >= start_year)
            & all_not_null("quantity_tonnes")
            & name_contains(product)
        )
        .groupBy("trade_year")
        .agg(
            F.sum("value_usd").alias("total_value_usd"),
            F.sum("quantity_tonnes").alias("total_tonnes"),
            weighted_price().alias("price_usd_per_tonne"),
        )
    )


def price_change(
    trade: DataFrame, product: str, start_year: int, end_year: int
) -> DataFrame:
    """Return a single row with a product's world price in both years and the percentage change."""
    both_years = trade.where(F.col("trade_year").isin(start_year, end_year))
    start_price, end_price = (
        sum_where(_in_year(year), "price_usd_per_tonne")
        for year in (start_year, end_year)
    )
    return price_by_year(both_years, product, min(start_year, end_year)).agg(
        start_price.alias("start_price"),
        end_price.alias("end_price"),
        F.try_divide(100 * (end_price - start_price), start_price).alias(
            "change_percent"
        ),
    )


def continent_imports(trade: DataFrame, ref_country: DataFrame, year: int) -> DataFrame:
    """Rank continents by import value for a year."""
    per_country = trade.where(flow_is(IMPORT) & _in_year(year)).groupBy(
        "country_un_code"
    )
    per_continent = (
        per_country.agg(F.sum("value_usd").alias("value_usd"))
        .join(continents(ref_country), "country_un_code")
        .groupBy("continent")
        .agg(F.sum("value_usd").alias("import_value_usd"))
    )
    rank = F.row_number().over(
        Window.orderBy(desc_rounded("import_value_usd"), "continent")
    )
    return per_continent.select("continent", rank.alias("place"), "import_value_usd")


def export_increase(
    trade: DataFrame, product: str, start_year: int, end_year: int, n: int
) -> DataFrame:
    """Return the top `n` countries by export value increase, among those that exported the product in both years."""
    changes = (
        _exports_in_two_years(trade.where(name_contains(product)), start_year, end_year)
        .withColumn("increase_usd", F.col("end_value_usd") - F.col("start_value_usd"))
        .where(all_not_null("increase_usd"))
    )
    ranked = top_n(changes, [desc_rounded("increase_usd"), "country_name"], n)
    return ranked.select(
        "country_name", "place", "start_value_usd", "end_value_usd", "increase_usd"
    )


def growth_multiple(trade: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Return each country's ratio of end-year to start-year export value, or null if either year is missing."""
    totals = _exports_in_two_years(trade, start_year, end_year)
    return totals.withColumn(
        "growth_multiple", F.try_divide("end_value_usd", "start_value_usd")
    )


def compare_countries(
    trade: DataFrame,
    product: str,
    first_country: str,
    second_country: str,
    start_year: int,
    end_year: int,
) -> DataFrame:
    """Return two countries' yearly export values for a product, with one column per country."""
    country = F.col("country_name")
    return (
        trade.where(
            is_export()
            & F.col("trade_year").between(start_year, end_year)
            & name_contains(product)
        )
        .where(country.isin(first_country, second_country))
        .groupBy("trade_year")
        .agg(
            sum_where(country == first_country).alias("first_value_usd"),
            sum_where(country == second_country).alias("second_value_usd"),
        )
    )


def share_of_total(
    trade: DataFrame, product: str, countries: Sequence[str], start_year: int
) -> DataFrame:
    """Return a single row with the countries' combined share of a product's world export value since `start_year`."""
    countries_value = zero_if_null(
        sum_where(F.col("country_name").isin(list(countries)))
    )
    world_value = zero_if_null(F.sum("value_usd"))
    return trade.where(
        is_export() & (F.col("trade_year") >= start_year) & name_contains(product)
    ).agg(
        countries_value.alias("countries_value_usd"),
        world_value.alias("world_value_usd"),
        F.try_divide(countries_value, world_value).alias("value_share"),
    )
