"""Compare results as multisets of rows, with a tolerance for floating-point summation order."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidebook import plain_sql
from tidebook.sources.snapshot import SCHEMAS


def row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def run_sql(snapshot_dir: str, sql_text: str) -> pa.Table:
    """Run a SQL statement against a snapshot directory using DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql_text).to_arrow_table()


def run_reference_sql(snapshot_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's plain SQL statements by name."""
    return run_sql(snapshot_dir, plain_sql.statement(query_name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring order."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            abs_tolerance = 1e-13 * np.abs(
                np.nan_to_num(expected[name].to_numpy(), posinf=0)
            ).max(initial=1)
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=1e-9,
                atol=abs_tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, then by float columns at single precision."""
    names = sorted(
        table.column_names,
        key=lambda name: (pa.types.is_floating(table[name].type), name),
    )
    keys = {
        n: (
            table[n].cast(pa.float32(), safe=False)
            if table[n].type == pa.float64()
            else table[n]
        )
        for n in names
    }
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in names])
    )
