"""Repair formatting issues that cause raw rows to be dropped in staging or left unmatched in lookup joins."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.models import staging
from tidebook.operators.skew import join_summary
from tidebook.schema import RAW_FIGURES
from tidebook.session import run_concurrently
from tidebook.sources.tables import Table
from tidebook.sources.warehouse import Warehouse

_THOUSANDS_SEPARATED_PATTERN = r"\A[+-]?+[0-9]{1,3}+(?:,[0-9]{3})++(?:\.[0-9]++)?+\z"


def repair_figures(
    raw_df: DataFrame, country_df: DataFrame, commodity_df: DataFrame
) -> DataFrame:
    """Return all raw rows with unambiguous formatting issues fixed and a `repaired_fields` count.

    Flow, status, year and value are trimmed, flow and status are uppercased, `2010.0` becomes `2010` and `1,234.5`
    becomes `1234.5`. A code is replaced with its lookup code if exactly one matches, ignoring surrounding spaces
    and leading zeros. The repair is idempotent.
    """
    value = F.trim("value")
    repairs = {
        **{
            name: F.translate(F.trim(name), ascii_lowercase, ascii_uppercase)
            for name in ("trade_flow_code", "status")
        },
        "period": F.regexp_replace(F.trim("period"), r"\A([0-9]++)\.0\z", "$1"),
        "value": F.when(
            value.rlike(_THOUSANDS_SEPARATED_PATTERN), F.replace(value, F.lit(","))
        ).otherwise(value),
    }
    lookups = {
        "country_un_code": country_df.select("un_code"),
        "commodity_fao_code": commodity_df.select("fao_code"),
    }
    for code_col, lookup_df in lookups.items():
        code_mapping_df = _get_unambiguous_codes(lookup_df.toDF("code")).toDF(
            "bare", f"listed_{code_col}"
        )
        raw_df = join_summary(
            raw_df.withColumn("bare", _normalize_code(code_col)),
            code_mapping_df,
            ["bare"],
            "left",
        )
        repairs[code_col] = F.coalesce(f"listed_{code_col}", code_col)
    repaired_count = sum(
        (~expr.eqNullSafe(F.col(name))).cast("int") for name, expr in repairs.items()
    )
    output_cols = [
        repairs.get(name, F.col(name)).alias(name) for name in RAW_FIGURES.names
    ]
    return raw_df.select(*output_cols, repaired_count.alias("repaired_fields"))


def store_repaired(warehouse: Warehouse) -> dict[str, Table]:
    """Write `<name>_repaired` copies of both raw trade tables as alternative staging inputs. Return them by dataset."""
    raw_tables = warehouse.raw_tables()

    def write_repaired_table(model: staging.StagingModel) -> tuple[str, Table]:
        repaired_df = repair_figures(
            warehouse.raw(model.source).read(), raw_tables.country, raw_tables.commodity
        )
        return model.dataset, warehouse.raw(f"{model.source}_repaired").replace(
            repaired_df
        )

    return dict(run_concurrently(warehouse.spark, write_repaired_table, staging.MODELS))


def _normalize_code(code_col: str) -> Column:
    return F.ltrim(F.trim(code_col), F.lit("0"))


def _get_unambiguous_codes(df: DataFrame) -> DataFrame:
    variants_df = df.groupBy(_normalize_code("code")).agg(
        F.min("code").alias("first"), F.max("code").alias("last")
    )
    return variants_df.where(F.col("first") == F.col("last")).drop("last")
