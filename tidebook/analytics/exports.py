"""Export aggregations at a configurable grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.columns import is_export, all_not_null, weighted_price

LINE_KEY = ["country_un_code", "commodity_fao_code"]


def aggregate_export_values(trade_df: DataFrame, *keys: str) -> DataFrame:
    """Return total `export_value_usd` grouped by `keys`, excluding rows with a null key."""
    return (
        trade_df.where(is_export() & all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.sum("value_usd").alias("export_value_usd"))
    )


def aggregate_export_prices(trade_df: DataFrame, *keys: str) -> DataFrame:
    """Return export `usd`, `tonnes` and `price` grouped by `keys`, excluding rows with a null key or quantity."""
    return (
        trade_df.where(is_export() & all_not_null(*keys, "quantity_tonnes"))
        .groupBy(*keys)
        .agg(
            F.sum("value_usd").alias("usd"),
            F.sum("quantity_tonnes").alias("tonnes"),
            weighted_price().alias("price"),
        )
    )
