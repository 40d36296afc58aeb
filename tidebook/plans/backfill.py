"""Backfill a range of years of trade values from a new release, leaving the other years unchanged."""

from tidebook.models import staging
from tidebook.plans.load import read_extract
from tidebook.schema import STAGED_VALUE
from tidebook.sources import layouts
from tidebook.sources.tables import Table
from tidebook.sources.warehouse import Warehouse


def value_history(warehouse: Warehouse) -> Table:
    """The staged trade values as a table with a partition per year."""
    return warehouse.staging("trade_value_history", STAGED_VALUE, by_year=True)


def backfill(
    warehouse: Warehouse, release: str, first_year: int, last_year: int
) -> Table:
    """Overwrite the history partitions from `first_year` through `last_year` with data from the release.

    A missing history table is first initialized from the raw table. Years missing from the release end up empty.
    """
    if first_year > last_year:
        raise ValueError(
            f"The first year, {first_year}, is after the last, {last_year}."
        )
    history = value_history(warehouse)
    if not history.attach():
        history.replace(staging.VALUES.rows(warehouse.raw("raw_trade_value").read()))
    release_values = staging.VALUES.rows(
        read_extract(warehouse.spark, release, layouts.VALUE)
    )
    history.replace_years(release_values, range(first_year, last_year + 1))
    return history
