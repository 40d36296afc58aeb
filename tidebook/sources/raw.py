"""The four raw source tables that all models are built from."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class RawTables:
    """One load of the publisher's data, with all columns as strings."""

    value: DataFrame
    quantity: DataFrame
    commodity: DataFrame
    country: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> "RawTables":
        """Read the four tables by name."""
        return cls(
            read_table("raw_trade_value"),
            read_table("raw_trade_quantity"),
            read_table("ref_commodity"),
            read_table("ref_country"),
        )

    def where(self, condition: Column) -> "RawTables":
        """Return a copy with the value and quantity tables filtered by a condition on their key columns."""
        return replace(
            self,
            value=self.value.where(condition),
            quantity=self.quantity.where(condition),
        )
