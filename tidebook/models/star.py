"""The dashboard's star schema: a fact table with one row per trade key, and dimensions with unique keys.

The wide mart repeats a value for every matching quantity and lookup row. Joins in this schema cannot double-count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.columns import is_trusted, all_not_null
from tidebook.models import marts, staging
from tidebook.operators.combine import stack
from tidebook.schema import TRADE_FACTS, TRADE_KEY
from tidebook.session import run_concurrently
from tidebook.sources.raw import RawTables
from tidebook.sources.warehouse import Warehouse

FACT_TABLE = "fact_trade"
DIMENSION_KEYS = {
    "dim_country": "country_un_code",
    "dim_commodity": "commodity_fao_code",
}


def build_facts(raw: RawTables) -> DataFrame:
    """Sum official and estimated USD values per trade key, along with tonnes regardless of quality flag."""
    values = staging.VALUES.rows(raw.value).where(is_trusted())
    quantities = staging.QUANTITIES.rows(raw.quantity).where(all_not_null(*TRADE_KEY))
    agg_exprs = [F.sum(name).alias(name) for name in ("value_usd", "quantity_tonnes")]
    return (
        stack([values, quantities])
        .groupBy(TRADE_KEY)
        .agg(*agg_exprs)
        .where(all_not_null("value_usd"))
    )


def build_dimension(
    lookup_df: DataFrame, facts_df: DataFrame, key_col: str
) -> DataFrame:
    """Return one row per key in the lookup or facts, keeping the first when sorted by attributes with nulls last."""
    attributes = lookup_df.drop(key_col).columns
    sort_key = F.struct(
        *[
            field
            for name in attributes
            for field in (F.isnull(name).alias(f"no_{name}"), name)
        ]
    )
    by_key = (
        stack([lookup_df, facts_df.select(key_col).distinct()])
        .where(all_not_null(key_col))
        .groupBy(key_col)
    )
    return by_key.agg(F.min(sort_key).alias("entry")).select(
        key_col, *[f"entry.{name}" for name in attributes]
    )


def validate_dimension(dim_df: DataFrame, facts_df: DataFrame, key_col: str) -> None:
    """Raise ValueError if the dimension has a duplicate key or is missing a key referenced by the facts."""
    keys_df = stack(
        [
            dim_df.select(key_col, F.lit(1).alias("listed")),
            facts_df.select(key_col).where(all_not_null(key_col)),
        ]
    )
    if (
        violation := keys_df.groupBy(key_col)
        .agg(F.count("listed").alias("rows"))
        .where("rows != 1")
        .first()
    ):
        raise ValueError(
            f"The dimension has {violation.rows} rows for {key_col} {violation[key_col]!r}."
        )


def build_star(warehouse: Warehouse) -> None:
    """Overwrite the fact table and both dimensions, then validate key uniqueness and referential integrity."""
    raw = warehouse.raw_tables()
    facts_df = warehouse.mart(FACT_TABLE).replace(build_facts(raw)).read()
    countries_df = raw.country.select(
        "un_code", "name_en", "iso3_code", "continent_group"
    )
    lookups = {
        "dim_country": countries_df.toDF(
            "country_un_code", "country_name", "country_iso3", "continent"
        ),
        "dim_commodity": marts.select_commodity_names(raw.commodity),
    }

    def refresh_dimension(name: str) -> None:
        dim_table = warehouse.mart(name).replace(
            build_dimension(lookups[name], facts_df, DIMENSION_KEYS[name])
        )
        validate_dimension(dim_table.read(), facts_df, DIMENSION_KEYS[name])

    run_concurrently(warehouse.spark, refresh_dimension, DIMENSION_KEYS)


def read_facts_with_dimensions(warehouse: Warehouse) -> DataFrame:
    """Read the fact table and left join it to its dimensions."""
    df = warehouse.mart(FACT_TABLE).read()
    for name, key_col in DIMENSION_KEYS.items():
        df = df.join(warehouse.mart(name).read(), key_col, "left")
    return df.select(*TRADE_FACTS.names, *df.drop(*TRADE_FACTS.names).columns)
