"""Run read-only user SQL against an allowlist of tables, with a limit on the rows returned."""

import re
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, NumericType, StructType

from tidebook.session import time_limit
from tidebook.sources.tables import Table

DEFAULT_ROW_LIMIT = 100
MAX_ROW_LIMIT = 500
DEFAULT_TIMEOUT_SECONDS = 300

_SESSION_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}
_COMMENT_PATTERN = r"--[^\r\n]*+|/\*(?:/\*(?>.*?\*/)|(?!\*/).)*+\*/"
_QUERY_START_PATTERN = re.compile(
    rf"(?:\s|\(|{_COMMENT_PATTERN})*+(?:SELECT|WITH)\b", re.IGNORECASE | re.DOTALL
)

# Leaf plan nodes whose rows come from the statement itself rather than a table.
_NON_TABLE_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}
# A query can run an external program with TRANSFORM or call arbitrary Java methods with reflect().
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(?:ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)


class RejectedStatementError(ValueError):
    """Raised when a statement is not a single read-only query on the allowed tables."""


@dataclass(frozen=True)
class QueryResult:
    """A statement's row-limited result in query order, or an error `message` if it was rejected or failed.

    `schema` is the original query schema. In `rows`, all types except numeric, boolean and binary are cast to string,
    as Python cannot represent some Spark values: year-month intervals, dates after 9999 and maps with array keys.
    """

    row_limit: int
    schema: StructType | None = None
    rows: list[Row] = field(default_factory=list)
    message: str | None = None

    @property
    def answered(self) -> bool:
        """Whether the statement completed successfully."""
        return self.message is None


def applied_limit(row_limit: int | None) -> int:
    """Return the requested limit capped at `MAX_ROW_LIMIT`, or the default if it is missing or below 1."""
    return (
        DEFAULT_ROW_LIMIT
        if row_limit is None or row_limit < 1
        else min(row_limit, MAX_ROW_LIMIT)
    )


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, falling back to the exception's class name."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


class ReadOnlySqlExecutor:
    """Exposes tables by their unqualified names in a separate session, isolated from the caller's temp views.

    Statements are validated with Spark's parser and analyzer, so comments and string literals cannot bypass checks.
    Each table's file listing is captured at construction; create a new instance after a job modifies the tables.
    """

    def __init__(self, *tables: Table, seconds_per_statement: float | None = None):
        spark = tables[0].spark
        self._seconds = seconds_per_statement
        self._session = spark.newSession()
        inherited_conf = {
            key: value
            for key, value in spark.conf.getAll.items()
            if spark.conf.isModifiable(key)
        }
        for key, value in {**inherited_conf, **_SESSION_SETTINGS}.items():
            self._session.conf.set(key, value)
        for table in tables:
            replace(table, spark=self._session).read().createTempView(table.name)
        self._offered = {f"{table.database}.{table.name}".lower() for table in tables}

    def run(self, sql_text: str | None, row_limit: int | None = None) -> QueryResult:
        """Execute one statement. Rejections and failures are reported in the result's `message`, not raised."""
        limit = applied_limit(row_limit)
        try:
            df = self.query(sql_text or "")
            with time_limit(self._session, self._seconds):
                return QueryResult(
                    limit, df.schema, _prepare_for_collect(df).limit(limit).collect()
                )
        except Exception as error:
            return QueryResult(limit, message=summarize_error(error))

    def query(self, sql_text: str) -> DataFrame:
        """Return a lazy DataFrame for the statement, with no row limit applied. Raise if validation fails."""
        if not _QUERY_START_PATTERN.match(sql_text):
            raise RejectedStatementError("Only a SELECT query is answered.")
        # Spark executes write statements eagerly, so validate with DESCRIBE QUERY, which only accepts a single query.
        self._session.sql(f"DESCRIBE QUERY {sql_text}")
        df = self._session.sql(sql_text)
        plan = df._jdf.queryExecution().analyzed()
        if _CODE_EXECUTION_PATTERN.search(plan.toJSON()):
            raise RejectedStatementError(
                "A query may not run programs or Java methods."
            )
        leaves = (
            leaf
            for subplan in (plan, *_seq_to_list(plan.subqueriesAll()))
            for leaf in _seq_to_list(subplan.collectLeaves())
        )
        if not all(
            leaf.nodeName() in _NON_TABLE_LEAF_NODES
            or _table_name(leaf) in self._offered
            for leaf in leaves
        ):
            raise RejectedStatementError(
                "The query reads a table that is not on offer."
            )
        return df


def _prepare_for_collect(df: DataFrame) -> DataFrame:
    """Cast all columns except numeric, boolean and binary ones to string.

    Columns are referenced by position because a query may return duplicate column names.
    """
    renamed_df = df.toDF(*[f"column_{position}" for position in range(len(df.columns))])
    safe_types = (NumericType, BooleanType, BinaryType)
    casts = {
        c.name: F.col(c.name).cast("string")
        for c in renamed_df.schema
        if not isinstance(c.dataType, safe_types)
    }
    return renamed_df.withColumns(casts).toDF(*df.columns)


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _table_name(leaf: JavaObject) -> str | None:
    if leaf.nodeName() != "LogicalRelation" or leaf.catalogTable().isEmpty():
        return None
    table = leaf.catalogTable().get()
    return f"{table.database()}.{table.identifier().table()}".lower()
