"""Merge revisions into the stored tables without loading a full release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.columns import all_not_null
from tidebook.models import staging
from tidebook.plans.build import rebuild_years
from tidebook.revisions.rules import (
    apply_revisions,
    get_affected_years,
    filter_valid_revisions,
)
from tidebook.session import run_concurrently
from tidebook.sources.tables import Table
from tidebook.sources.warehouse import Warehouse


def merge_into_raw(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Apply the revisions to both raw trade tables. Each table's merge is atomic and idempotent.

    Raw rows have no issue timestamp, so pass all revisions since the last load, not only new ones.
    """

    def merge_table(model: staging.StagingModel) -> None:
        table = warehouse.raw(model.source)
        table.replace(
            apply_revisions(table.read(), filter_valid_revisions(revisions, model))
        )

    run_concurrently(warehouse.spark, merge_table, staging.MODELS)


def update_marts(warehouse: Warehouse, revisions: DataFrame) -> list[int]:
    """Merge the revisions, rebuild only the affected year partitions of the marts, and return those years."""
    merge_into_raw(warehouse, revisions)
    years = get_affected_years(filter_valid_revisions(revisions))
    rebuild_years(warehouse, years)
    return years


def build_merged_commodities(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the latest entry for each code in either commodity list, with its `merge_state` and `previous_name`."""
    old_entry = F.col("old_entry")
    new_entry = F.col("new_entry")
    merge_state = (
        F.when(old_entry.isNull(), "added")
        .when(new_entry.isNull(), "retired")
        .when(old_entry == new_entry, "unchanged")
        .otherwise("changed")
    )
    return (
        _deduplicate_commodities(old_df, "old_entry")
        .join(_deduplicate_commodities(new_df, "new_entry"), "fao_code", "full")
        .select(
            "fao_code",
            *[
                F.coalesce(new_entry, old_entry)[name].alias(name)
                for name in ("commodity_name_en", "isscaap_group")
            ],
            merge_state.alias("merge_state"),
            F.when(merge_state == "changed", old_entry["commodity_name_en"]).alias(
                "previous_name"
            ),
        )
    )


def merge_commodities(warehouse: Warehouse, new_df: DataFrame) -> Table:
    """Upsert a new commodity list into the lookup table and return an audit table of each code's merge state.

    Retired codes are retained so that historical records still resolve to a commodity name.
    """
    lookup_table = warehouse.raw("ref_commodity")
    audit_table = warehouse.raw("ref_commodity_merge").replace(
        build_merged_commodities(lookup_table.read(), new_df)
    )
    lookup_table.replace(audit_table.read())
    return audit_table


def _deduplicate_commodities(commodities: DataFrame, alias: str) -> DataFrame:
    """Keep the first row per non-null code, ordered by name and then group, nulls last."""
    entry = F.struct(
        F.isnull("commodity_name_en").alias("unnamed"),
        "commodity_name_en",
        F.isnull("isscaap_group").alias("ungrouped"),
        "isscaap_group",
    )
    return (
        commodities.where(all_not_null("fao_code"))
        .groupBy("fao_code")
        .agg(F.min(entry).alias(alias))
    )
