"""Parse CSV text into records and fields.

Spark's CSV reader applies one header to all files and cannot distinguish an empty field from a missing one. Each
file in a release has its own header, and a record with an extra empty field is malformed, so the loader parses with
regular expressions instead. All quantifiers are possessive, so long fields cannot cause a stack overflow.

A record ends at LF, CRLF or a bare CR. A field is treated as quoted only if its closing quote is followed by a comma
or the end of a line. Any other quote is a literal character, so an unclosed quote affects only its own line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.functions.sql_text import identifier, string_literal

# Strings treated as null, whether quoted or unquoted.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED = r"[^,\r\n]*+"
_QUOTED_FIELD_TAIL = rf'{_QUOTED_CONTENT}"(?![^,\r\n])'
_FIELD = rf'(?>"{_QUOTED_FIELD_TAIL}|{_UNQUOTED})'

_LINE_START = r"(?:\A\uFEFF?+|[\r\n])"
_NOT_BLANK = r"(?![ \t]*+(?:[\r\n]|\z))"
_LINE_WITHOUT_QUOTES = r'[^"\r\n]*+(?!")'
_RECORD = rf"{_LINE_START}{_NOT_BLANK}({_LINE_WITHOUT_QUOTES}|{_FIELD}(?:,{_FIELD})*+)"

_UNCLOSED_FIELD = rf'"{_QUOTED_CONTENT}\z'
_ENDS_IN_QUOTES = rf"\A(?:(?!{_UNCLOSED_FIELD}){_FIELD},)*+{_UNCLOSED_FIELD}"


def records(text: Column) -> Column:
    """Split CSV text into records, dropping the byte-order mark, line terminators and blank lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def first_record(text: Column) -> Column:
    """Return the first record in the CSV text, or null if there is none."""
    return F.nullif(F.regexp_extract(text, _RECORD, 1), F.lit(""))


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes, preserving whitespace."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def null_if_missing(column: str) -> Column:
    """Replace values listed in `NULL_TOKENS` with null."""
    name = identifier(column)
    return F.expr(
        f"CASE WHEN {name} NOT IN ({', '.join(map(string_literal, NULL_TOKENS))}) THEN {name} END AS {name}"
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool = False) -> Column:
    """Return true if a quoted field is still open at the end of the line."""
    return (F.concat(F.lit('"'), line) if starts_in_quotes else line).rlike(
        _ENDS_IN_QUOTES
    )


def closes_quotes(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field closes that field.

    Return true for a valid closing quote, false for a malformed one, and null if the field remains open.
    """
    return F.when(
        ~line.rlike(rf"\A{_QUOTED_CONTENT}\z"), line.rlike(rf"\A{_QUOTED_FIELD_TAIL}")
    )
