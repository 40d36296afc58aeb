"""Compute statistics for the warehouse's tables and views after a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook import schema
from tidebook.functions.sql_text import identifier
from tidebook.models import marts, staging
from tidebook.operators.combine import stack
from tidebook.session import default_settings
from tidebook.sources.warehouse import Warehouse


def build_inventory(warehouse: Warehouse, *layers: str) -> DataFrame:
    """Return the type, row count, year range and totals of each table or view in `layers` ('raw', 'staging', 'marts')."""
    tables_by_layer = {
        "raw": (warehouse.raw_database, schema.RAW_TABLES),
        "staging": (
            warehouse.staging_database,
            [model.name for model in staging.MODELS],
        ),
        "marts": (warehouse.marts_database, schema.MARTS),
    }
    warehouse.attach()
    with default_settings(warehouse.spark):
        return stack(
            _compute_table_stats(warehouse, layer, database, name)
            for layer, (database, names) in tables_by_layer.items()
            if layer in layers
            for name in names
        )


def _compute_table_stats(
    warehouse: Warehouse, layer: str, database: str, name: str
) -> DataFrame:
    full_name = identifier(database, name)
    df = warehouse.spark.table(full_name)
    is_view = warehouse.spark.catalog.getTable(full_name).tableType == "VIEW"

    def column_or_null(column_name: str | None, data_type: str) -> Column:
        return (
            F.col(column_name)
            if column_name in df.columns
            else F.lit(None).cast(data_type)
        )

    return df.select(
        F.lit(name).alias("name"),
        F.lit(layer).alias("layer"),
        F.lit("view" if is_view else "table").alias("materialization"),
        F.count("*").alias("row_count"),
        F.min(column_or_null("trade_year", "bigint")).alias("first_year"),
        F.max(column_or_null("trade_year", "bigint")).alias("last_year"),
        F.sum(column_or_null(marts.VALUE_COLUMNS.get(name), "double")).alias(
            "total_value_usd"
        ),
        F.sum(column_or_null(marts.TONNES_COLUMNS.get(name), "double")).alias(
            "total_tonnes"
        ),
    )
