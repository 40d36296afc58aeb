"""Answer natural-language questions by translating them to SQL for `ReadOnlySqlExecutor`.

A translator is any callable that maps a question to a SQL statement. `ModelTranslator` uses a caller-supplied
language model; `keywords.KeywordTranslator` needs no model. `ReadOnlySqlExecutor` validates all generated SQL,
so translators do not need to be trusted.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidebook import schema
from tidebook.models.descriptions import COLUMN_DESCRIPTIONS
from tidebook.serving.desk import ReadOnlySqlExecutor, summarize_error

Translator = Callable[[str], str]


class UnclearQuestionError(ValueError):
    """Raised when a question is ambiguous or unsupported."""


@dataclass(frozen=True)
class Reply:
    """The generated SQL to show the user, with either its full result in `rows` or an error `message`."""

    sql_text: str | None
    rows: DataFrame | None = None
    message: str | None = None


def ask(
    sql_executor: ReadOnlySqlExecutor, question: str | None, translate: Translator
) -> Reply:
    """Translate a question to SQL and validate it. Errors are reported in the reply's `message`, not raised."""
    sql_text = None
    try:
        sql_text = translate(question or "")
        return Reply(sql_text, sql_executor.query(sql_text))
    except Exception as error:
        return Reply(sql_text, message=summarize_error(error))


@dataclass(frozen=True)
class ModelTranslator:
    """LLM-based translator. `complete` takes a system prompt and a question and returns the model's response."""

    complete: Callable[[str, str], str]

    def __call__(self, question: str) -> str:
        columns = [
            f"- {c.name} ({c.dataType.simpleString()}): {COLUMN_DESCRIPTIONS[c.name]}"
            for c in schema.TRADE_COMBINED
        ]
        instructions = [
            "Reply with one Spark SQL query and nothing else. It may read the table mart_trade_combined:",
            *columns,
            f"Keep to data_quality_flag IN {schema.TRUSTED_FLAGS} unless the question names other flags.",
            "Add up value_usd for value and quantity_tonnes for volume. A price is the ratio of those two sums.",
            "Write a LIMIT only if the question asks for a number of rows.",
        ]
        response = self.complete("\n".join(instructions), question)
        code_block = re.search(
            r"```(?:sql)?(.*?)```", response, re.DOTALL | re.IGNORECASE
        )
        return (code_block[1] if code_block else response).strip()
