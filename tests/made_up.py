"""Builders for small test datasets. All countries, products, figures and malformed records are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidebook import schema
from tidebook.sources.layouts import TRADE_HEADERS
from tidebook.sources.snapshot import SCHEMAS

HEADER = ",".join(TRADE_HEADERS.values())
MONDAY = datetime(2025, 1, 6, tzinfo=UTC)

COUNTRIES = [
    ("001", "Aldora", "AL", "ALD", "North"),
    ("002", "Brevia", "BR", "BRE", "South"),
]
COMMODITIES = [("F1", "Shrimps, frozen", "45"), ("F2", "Salmon, fresh", "23")]


def make_figure(line: str) -> tuple:
    """Parse 'flow country commodity period status value' into a raw row, with - for null and _ for a space."""
    flow, country, commodity, *rest = (
        None if token == "-" else token.replace("_", " ") for token in line.split()
    )
    return flow, country, commodity, "unit", *rest


def make_revision(
    revision_id: int,
    dataset: str,
    line: str,
    issued: float,
    received: float | None = None,
) -> tuple:
    """Build a revision row with times given in hours after `MONDAY`. A key-only line withdraws the figure."""
    kind, row = (
        ("set", make_figure(line))
        if len(line.split()) > 4
        else ("withdraw", make_figure(f"{line} - -"))
    )
    timestamps = (
        MONDAY + timedelta(hours=hours)
        for hours in (issued, issued if received is None else received)
    )
    return revision_id, dataset, kind, *row, *timestamps


def make_arrow_table(table_schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a Spark schema and rows."""
    return pa.Table.from_pylist(
        [dict(zip(table_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(table_schema),
    )


def make_dataframe(
    spark: SparkSession, table_schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from a schema (StructType or DDL string) and rows."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(make_arrow_table(table_schema, rows), table_schema)


def figures(spark: SparkSession, *lines: str) -> DataFrame:
    """Build a raw value or quantity DataFrame."""
    return make_dataframe(spark, schema.RAW_FIGURES, map(make_figure, lines))


def write_snapshot(
    folder: Path,
    values: Iterable[str] = (),
    quantities: Iterable[str] = (),
    **tables: list,
) -> str:
    """Write the given rows as a snapshot. Lookups default to `COUNTRIES` and `COMMODITIES`, other tables to empty."""
    rows_by_table = {"ref_country": COUNTRIES, "ref_commodity": COMMODITIES, **tables}
    rows_by_table |= {
        "raw_trade_value": map(make_figure, values),
        "raw_trade_quantity": map(make_figure, quantities),
    }
    folder.mkdir(exist_ok=True)
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(table_schema, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_figure_csv(*lines: str) -> str:
    """Build the CSV content of a value or quantity file."""
    return "\n".join(
        [
            HEADER,
            *(",".join(field or "" for field in make_figure(line)) for line in lines),
        ]
    )


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    """Write each text to its relative path under `folder`, without translating line endings."""
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_release(
    folder: Path, values: Sequence[str], quantities: Sequence[str]
) -> str:
    """Write a release in the publisher's download layout, with one CSV file per dataset."""
    contents = {
        "TRADE_VALUE.csv": make_figure_csv(*values),
        "TRADE_QUANTITY.csv": make_figure_csv(*quantities),
        "CL_FI_COMMODITY_ISSCFC.csv": 'Code,Name_En,ISSCAAP\nF1,"Shrimps, frozen",45\nF2,"Salmon, fresh",23\n',
        "CL_FI_COUNTRY_GROUPS.csv": "UN_Code,Name_En,ISO3_Code\n001,Aldora,ALD\n002,Brevia,BRE\n",
    }
    return write_files(folder, contents)


_EDGE_CASE_KEYS = [
    *(
        f"E 901 Z1 {year}"
        for year in (
            "1990",
            "2010",
            "_2010_",
            "+2011",
            "02012",
            "2022",
            "2022",
            "2023",
            "-7",
            "-",
        )
    ),
    *(f"{flow} 902 Z2 2020" for flow in ("I", "I", "R", "e", "E_", "Export", "-")),
    *(f"E {country} Z1 2022" for country in ("902", "903", "904", "905", "91", "-")),
    *(f"E 901 {commodity} 2023" for commodity in ("Z2", "Z3", "Z4", "Z9", "-")),
    "E 901 Z1 2010.0",
    "- - - -",
]
_EDGE_CASE_AMOUNTS = [
    "A 5",
    "E 1.25E+02",
    "X _7.5_",
    "a 3",
    "N 1",
    "- 2",
    "A -",
    "A 0",
    "A -4",
    "A 1,234.5",
    "A NaN",
]
_EDGE_CASE_FIGURES = [
    f"{key} {amount}" for key in _EDGE_CASE_KEYS for amount in _EDGE_CASE_AMOUNTS
]
_EDGE_CASE_FIGURE_FILES = [
    "",
    " \t\r\n\n",
    HEADER,
    "PERIOD,VALUE\n2020,1\n2020,1,1\n",
    make_figure_csv(*_EDGE_CASE_FIGURES[::3]),
    f'\ufeff\r\n{HEADER},VALUE\r\nE,901,"Z,1","two\nlines",2021,A,"5",6\r\n'
    f"E,901\r\n{HEADER}\r\nE,,Z1,NA,2021,A,8,,\r\n",
]
_EDGE_CASE_FILES = {
    "value_files": _EDGE_CASE_FIGURE_FILES,
    "quantity_files": _EDGE_CASE_FIGURE_FILES,
    "commodity_files": [
        "",
        "Code,Name\nZ1,Two columns\n",
        'A,B,C\nZ1," Shrimp ""x""",\nZ5,,9\n,No code,9\nZ5,Cod\n',
    ],
    "country_files": [
        "",
        "Other\nx\n",
        "Name_En,UN_Code,ISO2_Code\nZeta,901,NA\nZeta,901,NA\n",
    ],
}
_EDGE_CASE_ROWS = {
    "raw_trade_value": [make_figure(line) for line in _EDGE_CASE_FIGURES],
    "raw_trade_quantity": [
        make_figure(line)
        for line in [
            *_EDGE_CASE_FIGURES[::5],
            "E 905 Z1 2022 A 9000",
            "R 906 Z1 2000 A 1",
        ]
    ],
    "ref_country": [
        ("901", "Zeta", None, None, "North"),
        ("901", "Zeta", None, None, "East"),
        ("902", "Zeta", "ZB", "ZZB", None),
        ("902", "Ångra", "ZB", "ZZB", "West"),
        ("903", None, None, None, None),
        (None, "Nowhere", None, None, "North"),
    ],
    "ref_commodity": [
        ("Z1", "SHRIMP and salmon, fortunate", "60"),
        ("Z1", "SHRIMP and salmon, fortunate", "60"),
        ("Z2", "Ærfisk\nsliced ", None),
        ("Z2", "zander", "61"),
        ("Z3", "zander", "61"),
        ("Z4", None, "61"),
        (None, "No code", "62"),
    ],
    "trade_revisions": [
        *[make_revision(1, "value", "E 901 Z1 2022 A 500", 5, 900)] * 2,
        make_revision(2, "value", "E 901 Z1 2022", 5),
        make_revision(3, "quantity", "E 901 Z1 _2022 A 4", 6),
        make_revision(4, "quantity", "E 901 Z1 2022 A 8", 6.01, 2000),
        make_revision(5, "value", "E 901 Z1 1990 A oops", 7, 700),
        make_revision(6, "value", "E - Z1 2023 A 1", 8),
        make_revision(7, "other", "E 901 Z1 2023 A 1", 9),
        make_revision(8, "value", "E 907 Z1 1950 E 1", 167.99, 624),
    ],
    **{
        name: [(index, "same/name", text) for index, text in enumerate(texts)]
        for name, texts in _EDGE_CASE_FILES.items()
    },
}


def write_edge_case_snapshot(base_snapshot: str, folder: Path) -> str:
    """Copy a snapshot, appending nulls, duplicate rows and keys, unparseable numbers and malformed files."""
    for name, table_schema in SCHEMAS.items():
        edge_cases = make_arrow_table(table_schema, _EDGE_CASE_ROWS.get(name, ()))
        base_table = pq.read_table(
            f"{base_snapshot}/{name}.parquet", columns=table_schema.names
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)
