"""Column helpers shared by the text operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, NumericType


def text_of(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Return `text_of(column)` as UTF-8 bytes, whose `lower` and `split` only handle ASCII letters and whitespace."""
    return text_of(column).cast("binary")


def make_row_udf(
    func_factory: Callable[[], Callable[[Any], Any]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies a function to each value. `func_factory` builds the function once per task."""
    return make_batch_udf(lambda: partial(map, func_factory()), return_type)


def make_batch_udf(
    func_factory: Callable[[], Callable[[Iterable], Iterable]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies a function to each batch. `func_factory` builds the function once per task."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            yield pa.array(list(func(value.as_py() for value in batch)), arrow_type)

    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def expand_struct(df: DataFrame, struct_col: Column, keep: str = "*") -> DataFrame:
    """Select the `keep` columns followed by the struct's fields. A field replaces any column of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.select(keep, struct_col.alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def unpack_docs_with_text(df: DataFrame, doc_col: str, text: Column) -> DataFrame:
    """Flatten the `doc_col` struct into top-level columns, replacing its text."""
    return df.select(replace_doc_text(df, doc_col, text).alias(doc_col)).select(
        f"{doc_col}.*"
    )


def replace_doc_text(df: DataFrame, doc_col: str, text: Column) -> Column:
    """Return the `doc_col` struct with its text replaced, updating `n_chars` if that field exists and is numeric."""
    updated_doc = F.col(doc_col).withField("text", text)
    doc_schema = df.schema[doc_col].dataType
    if "n_chars" in doc_schema.names and isinstance(
        doc_schema["n_chars"].dataType, NumericType
    ):
        return updated_doc.withField(
            "n_chars", F.length(text).cast(doc_schema["n_chars"].dataType)
        )
    return updated_doc


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark does no subexpression elimination inside array functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond double precision."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))
