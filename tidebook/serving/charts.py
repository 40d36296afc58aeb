"""Extract bar chart data from a query result."""

from dataclasses import dataclass

from pyspark.sql.types import CharType, NumericType, StringType, StructType, VarcharType

from tidebook.serving.desk import QueryResult

MAX_BARS = 20


@dataclass(frozen=True)
class BarChart:
    """Chart data with a string x column and a numeric y column. Preserves row order, nulls and duplicates."""

    x_column: str
    y_column: str
    bars: list[tuple[str | None, float | None]]


def build_bar_chart(
    result: QueryResult, x_column: str | None = None, y_column: str | None = None
) -> BarChart | None:
    """Chart the first `MAX_BARS` rows, defaulting to the first string and first numeric column.

    Return None if the result is empty or either axis has no suitable column.
    """
    if not result.rows:
        return None
    x_idx = _find_column_index(
        result.schema, (StringType, CharType, VarcharType), x_column
    )
    y_idx = _find_column_index(result.schema, (NumericType,), y_column)
    if x_idx is None or y_idx is None:
        return None
    bars = [
        (row[x_idx], None if row[y_idx] is None else float(row[y_idx]))
        for row in result.rows[:MAX_BARS]
    ]
    return BarChart(result.schema[x_idx].name, result.schema[y_idx].name, bars)


def _find_column_index(
    schema: StructType, data_types: tuple[type, ...], name: str | None
) -> int | None:
    for index, field in enumerate(schema):
        if isinstance(field.dataType, data_types) and name in (None, field.name):
            return index
    return None
