"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names the operators use for intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *"doc given key id size count turn runs lines text_hash origin lot range language figures".split(),
    "a.b",
]

_SYLLABLES = "an be ca do el fi go hu in jo ka lo me nu or pa ri so tu ve".split()
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(seed: int, n_words: int) -> str:
    """Generate seeded random text from a vocabulary large enough to avoid repeated 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null and blank texts; null, extreme and duplicate IDs; duplicate rows; a huge text and word."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (None, None),
        (None, prose(9004, 30)),
        (None, prose(9005, 30)),
        *[(9006, prose(9006, 30))] * 2,
        (9007, prose(9007, 30)),
        (9007, prose(9008, 30)),
        (-(2**63), "É é İ ß 🐟 x y \x00 \x1c"),
        (2**63 - 1, "x" * 100_000),
        (9009, "\n".join(prose(seed, 10) for seed in range(10_000, 16_000))),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples, optionally extended with language and source."""
    padded = ((*row, None, None)[:4] for row in rows)
    return make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, using its name as its value."""
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(rows: Iterable) -> bool:
    """Return whether every row retains the values added by `with_conflicting_columns`."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def read_snapshot_rows(snapshot_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a snapshot table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{snapshot_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
