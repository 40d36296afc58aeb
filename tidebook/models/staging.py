"""Staging: cast raw strings to typed columns and filter out invalid or insignificant records.

The rules are SQL expressions so that the DataFrame functions, streaming jobs and catalog views can share them.
Every job evaluates them on every raw row, so they are written to be cheap.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.columns import is_export, is_trusted
from tidebook.schema import (
    ESTIMATED,
    NOT_SIGNIFICANT,
    OFFICIAL,
    RAW_FIGURES,
    SERIES_KEY,
)

YEAR = "try_cast(period AS BIGINT)"

# A cast also accepts strings such as '0x1p3', '5d' or digits with a trailing tab. The regexes reject those but are
# slow, so common inputs take a fast path: values that start and end with a digit, and four-digit years.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_VALUE_FAST_PATH = "value >= '1' AND contains('0123456789', substring(value, -1))"
_PERIOD_FAST_PATH = f"octet_length(period) = 4 AND {YEAR} >= 1000"
_AMOUNT_EXPR = f"CASE WHEN {_VALUE_FAST_PATH} OR value RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast(value AS DOUBLE) END"
_IS_YEAR = (
    f"{_PERIOD_FAST_PATH} OR period RLIKE r'{_INTEGER_PATTERN}' AND {YEAR} IS NOT NULL"
)

# Spark inlines a plain expression into every filter that uses it. A single-row generator parses the numbers only
# once, and only for rows that pass the caller's filters on flow, year or codes.
_PARSED_NUMBERS_EXPR = (
    f"inline(array(struct({_AMOUNT_EXPR} AS amount, {_IS_YEAR} AS is_year)))"
)

# Conditions a raw row must satisfy, in evaluation order, keyed by the outcome reported on failure.
_VALIDATION_RULES = {
    "null_status": "status IS NOT NULL",
    "not_significant": f"status != '{NOT_SIGNIFICANT}'",
    "null_value": "value IS NOT NULL",
    "unreadable_value": "abs(amount) < double('Infinity')",
    "not_positive": "amount > 0",
    "unreadable_period": "period IS NULL OR is_year",
}

KEPT = "kept"
UNPARSEABLE_OUTCOMES = ("unreadable_value", "unreadable_period")

_DROP_REASON_CASES = " ".join(
    f"WHEN ({rule}) IS NOT TRUE THEN '{outcome}'"
    for outcome, rule in _VALIDATION_RULES.items()
)
OUTCOME_EXPR = f"CASE {_DROP_REASON_CASES} ELSE '{KEPT}' END"

_IS_VALID = " AND ".join(f"({rule})" for rule in _VALIDATION_RULES.values())
_IS_UNPARSEABLE = f"{OUTCOME_EXPR} IN {UNPARSEABLE_OUTCOMES}"
_RAISE_PARSE_ERROR = f"raise_error('Unreadable number in ' || to_json(struct({', '.join(SERIES_KEY)}, period, value)))"
_IS_VALID_OR_RAISE = f"CASE WHEN {_IS_VALID} THEN true WHEN {_IS_UNPARSEABLE} THEN {_RAISE_PARSE_ERROR} ELSE false END"


@dataclass(frozen=True)
class StagingModel:
    """The typed view `name` over the raw table `source`, which holds the records of `dataset`.

    Rows with an unparseable number are dropped; with `strict` they fail the query instead.
    """

    name: str
    source: str
    dataset: str
    measures: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The view's select expressions, evaluated on raw rows with a parsed `amount`."""
        return (
            *SERIES_KEY,
            f"{YEAR} AS trade_year",
            "status AS data_quality_flag",
            *self.measures,
        )

    def rows(
        self, raw_df: DataFrame, *passthrough_cols: str, strict: bool = False
    ) -> DataFrame:
        """Stage a raw batch or streaming DataFrame, keeping `passthrough_cols` unchanged."""
        return (
            with_parsed_numbers(raw_df)
            .where(_filter_condition(strict))
            .selectExpr(*self.columns, *passthrough_cols)
        )

    def query(self, raw_table: str, strict: bool = False) -> str:
        """Build the SQL equivalent of `rows` for a catalog table."""
        return _build_select(self.columns, raw_table, _filter_condition(strict))


VALUES = StagingModel(
    name="stg_trade_value",
    source="raw_trade_value",
    dataset="value",
    measures=(
        "amount AS value_usd_thousands",
        "1000 * amount AS value_usd",
        f"decode(status, '{OFFICIAL}', 'Official', '{ESTIMATED}', 'Estimated', 'Other') AS data_quality_label",
    ),
)
QUANTITIES = StagingModel(
    name="stg_trade_quantity",
    source="raw_trade_quantity",
    dataset="quantity",
    measures=("amount AS quantity_tonnes",),
)
MODELS = (VALUES, QUANTITIES)


def trusted_exports(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Stage raw values or their revisions, keeping only official and estimated exports."""
    return VALUES.rows(raw_df, *passthrough_cols).where(is_export() & is_trusted())


def recompute_measures(df: DataFrame) -> DataFrame:
    """Recompute the USD value and quality label of staged values so that upstream shuffles can prune both columns."""
    base_df = df.withColumnRenamed("value_usd_thousands", "amount").withColumn(
        "status", F.col("data_quality_flag")
    )
    return (
        base_df.drop("value_usd", "data_quality_label")
        .selectExpr("*", *VALUES.measures)
        .drop("amount", "status")
    )


def in_years(years: Collection[int]) -> Column:
    """Return a predicate that matches raw rows in `years` and never evaluates to null.

    A period contains its year's digits regardless of formatting. Unlike the cast, that check is pushed down to
    Parquet dictionary filtering, so the scan skips row groups from other years.
    """
    has_digits = (
        " OR ".join(f"contains(period, '{abs(year)}')" for year in years) or "false"
    )
    return F.expr(has_digits) & F.expr(YEAR).isin(list(years)).eqNullSafe(True)


def with_parsed_numbers(raw_df: DataFrame) -> DataFrame:
    """Add `amount` (the value, if it is a valid decimal) and `is_year`, as required by `OUTCOME_EXPR` and the models."""
    return raw_df.selectExpr("*", _PARSED_NUMBERS_EXPR)


def with_outcome(raw_df: DataFrame) -> DataFrame:
    """Add `outcome`: 'kept', or the name of the first validation rule that the row fails."""
    return with_parsed_numbers(raw_df).select(
        *raw_df.columns, F.expr(OUTCOME_EXPR).alias("outcome")
    )


def build_unparseable_query(raw_table: str) -> str:
    """Build a SQL query for the rows that staging rejects due to an unparseable number, with their outcome."""
    return _build_select(
        [*RAW_FIGURES.names, f"{OUTCOME_EXPR} AS outcome"], raw_table, _IS_UNPARSEABLE
    )


def _build_select(columns: Iterable[str], raw_table: str, condition: str) -> str:
    return f"SELECT {', '.join(columns)} FROM (SELECT *, {_PARSED_NUMBERS_EXPR} FROM {raw_table}) WHERE {condition}"


def _filter_condition(strict: bool) -> str:
    return _IS_VALID_OR_RAISE if strict else _IS_VALID
