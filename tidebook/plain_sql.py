"""Reference implementations in plain DuckDB SQL for every exactly defined result.

The statements live in each package's `sql` directory. They are written for readability rather than speed, and
the tests compare the Spark jobs against them. A statement can reference another by name, as if it were a table.
The directive `-- reads X in place of Y` overrides an input for all of the statement's dependencies. This allows,
for example, defining the price mart after revisions without duplicating the mart's SQL.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_OVERRIDE_PATTERN = re.compile(
    r"^-- reads (\w+) in place of (\w+)$", re.MULTILINE
)


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str, given: Collection[str]) -> list[str]:
    references = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_load_definitions()[name])
        if has_statement(table) and table not in given
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for table in references
                    for dep in _resolve_dependencies(table, given)
                ),
                name,
            ]
        )
    )


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_definitions()


def statement(name: str) -> str:
    """Return the named statement with its dependencies as CTEs, ready to run against views of a snapshot's tables."""
    ctes = {
        target: statement(source)
        for source, target in _TABLE_OVERRIDE_PATTERN.findall(_load_definitions()[name])
    }
    for cte_name in _resolve_dependencies(name, given=list(ctes)):
        has_overrides = cte_name != name and _TABLE_OVERRIDE_PATTERN.search(
            _load_definitions()[cte_name]
        )
        ctes[cte_name] = (
            statement(cte_name) if has_overrides else _load_definitions()[cte_name]
        )
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
        + f"\nSELECT * FROM {name}\n"
    )
