"""Layouts of the four CSV extracts in a release, with rules for mapping headers to raw column positions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each column of the raw value and quantity tables to the publisher's header name.
TRADE_HEADERS = {
    "trade_flow_code": "TRADE_FLOW.ALPHA_CODE",
    "country_un_code": "COUNTRY_REPORTER.UN_CODE",
    "commodity_fao_code": "COMMODITY.FAO_CODE",
    "measure": "MEASURE",
    "period": "PERIOD",
    "status": "STATUS",
    "value": "VALUE",
}

# Maps each column of the country reference table to the publisher's header name.
COUNTRY_HEADERS = {
    "un_code": "UN_Code",
    "name_en": "Name_En",
    "iso2_code": "ISO2_Code",
    "iso3_code": "ISO3_Code",
    "continent_group": "Continent_Group",
}

# Header names vary between commodity files, so the three columns are matched by regex.
COMMODITY_HEADER_PATTERNS = {
    "fao_code": "Code|code",
    "commodity_name_en": "(?i)name",
    "isscaap_group": "ISSCAAP|Group",
}


@dataclass(frozen=True)
class Layout:
    """Header validation and column mapping for one file type, as expressions over an array of header names.

    Attributes:
        missing: Returns the header's unmet requirements as an array of strings.
        positions: Returns the 1-based position of each raw column, or 0 if the column is absent.
    """

    missing: Callable[[Column], Column]
    positions: Callable[[Column], dict[str, Column]]

    def accepts(self, header: Column) -> Column:
        """Return whether a file with this header can be loaded."""
        return F.size(self.missing(header)) == 0


def _missing_unless(condition: Column, requirement: str) -> Column:
    return F.when(condition, F.array()).otherwise(F.array(F.lit(requirement)))


def _exact_positions(
    header: Column, column_mapping: Mapping[str, str]
) -> dict[str, Column]:
    return {
        column: F.array_position(header, name)
        for column, name in column_mapping.items()
    }


def _first_match_position(
    header: Column, pattern: str, default_position: int
) -> Column:
    position = F.array_position(
        F.transform(header, lambda name: name.rlike(pattern)), True
    )
    return F.when(position > 0, position).otherwise(default_position)


def _infer_positions(header: Column) -> dict[str, Column]:
    """Return the position of each column's first matching header name, defaulting to 1, 2 and 3 respectively."""
    patterns = enumerate(COMMODITY_HEADER_PATTERNS.items(), start=1)
    return {
        column: _first_match_position(header, pattern, default_position)
        for default_position, (column, pattern) in patterns
    }


TRADE_LAYOUT = Layout(
    missing=lambda header: F.array_except(F.lit(list(TRADE_HEADERS.values())), header),
    positions=lambda header: _exact_positions(header, TRADE_HEADERS),
)
COMMODITY_LAYOUT = Layout(
    missing=lambda header: _missing_unless(
        F.size(header) >= len(COMMODITY_HEADER_PATTERNS), "one of code, name and group"
    ),
    positions=_infer_positions,
)
COUNTRY_LAYOUT = Layout(
    missing=lambda header: _missing_unless(F.size(header) > 0, "a header"),
    positions=lambda header: _exact_positions(header, COUNTRY_HEADERS),
)


@dataclass(frozen=True)
class Extract:
    """One dataset in a release, read from the subfolder `name` or, failing that, the single file `file_name`."""

    name: str
    file_name: str
    table: str
    layout: Layout


# File names match the publisher's download.
VALUE = Extract("value", "TRADE_VALUE.csv", "raw_trade_value", TRADE_LAYOUT)
QUANTITY = Extract("quantity", "TRADE_QUANTITY.csv", "raw_trade_quantity", TRADE_LAYOUT)
COMMODITY = Extract(
    "commodity", "CL_FI_COMMODITY_ISSCFC.csv", "ref_commodity", COMMODITY_LAYOUT
)
COUNTRY = Extract("country", "CL_FI_COUNTRY_GROUPS.csv", "ref_country", COUNTRY_LAYOUT)
EXTRACTS = (VALUE, QUANTITY, COMMODITY, COUNTRY)
