"""Detect known licences and licence notices by the digest of their canonical text.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, list markers, copyright lines
and spelling variants are ignored. Any other difference changes the digest, so a match implies the same wording.
Texts are hashed map-side, and only the digests are joined with the catalogue.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from importlib import resources
from itertools import accumulate, product
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.frames import to_utf8_bytes, make_row_udf, text_of
from tidebook.session import create_report_df
from tidebook.sources.folders import materialize

# Ordered from least to most restrictive.
CATEGORIES = (
    "public domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)

# Maps each SPDX identifier to its category and the aliases used in notices.
LICENCES = {
    "0BSD": ("permissive", ["Zero-Clause BSD License"]),
    "AGPL-3.0": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3"],
    ),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD License", "Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD License", "New BSD License"]),
    "CC-BY-4.0": (
        "permissive",
        ["Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-NC-4.0": (
        "non-commercial",
        ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    ),
    "CC0-1.0": ("public domain", ["CC0", "CC0 1.0 Universal"]),
    "GPL-2.0": (
        "copyleft",
        ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    ),
    "ISC": ("permissive", []),
    "LGPL-3.0": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3"],
    ),
    "MIT": ("permissive", []),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    ),
    "Unlicense": ("public domain", []),
    "Zlib": ("permissive", []),
}
ALL_RIGHTS_RESERVED = (
    "LicenseRef-All-Rights-Reserved",
    "proprietary",
    "All rights reserved.",
)

# A notice consists of one phrase from each tuple, followed by a licence name.
_NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is"),
    ("licensed", "released", "distributed", "available"),
    ("under", "under a", "under the", "under the terms of the"),
)

# The text after this marker only explains how to apply the licence and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Maps equivalent spellings to their canonical form.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

_WORD = re.compile(r"[^\W_]+|&")
_COPYRIGHT_LINE = re.compile(
    r"\W*?(?:copyright\W{0,3}(?:\(c\)|©|\d|[<\[{])|\(c\) ?\d|©)"
)
_LIST_MARKER = re.compile(r"\W*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s+(?=\S)")
_PARTS_SCHEMA = "text_digest string, parts array<struct<first_line: int, last_line: int, is_entire: boolean, digest: binary>>"
_PREFILTER_BUCKETS = 1 << 18


def load_licence_catalogue(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue (`licence`, `category`, `text`) of full texts, headers and one-line notices."""
    rows = [ALL_RIGHTS_RESERVED]
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        licence = file.name.removesuffix(".txt").removesuffix(".header")
        (category, aliases), text = LICENCES[licence], file.read_text(encoding="utf-8")
        titles = [
            "",
            f"{licence} License",
            f"The {licence} License",
            f"The {licence} License ({licence})",
            *aliases,
        ]
        variants = {text, "".join(text.partition(_END_OF_TERMS)[:2])}
        rows += [
            (licence, category, f"{title}\n{variant}")
            for title, variant in product(titles, sorted(variants))
        ]
    for licence, (category, aliases) in LICENCES.items():
        notices = map(
            " ".join, product(*_NOTICE_PARTS, [licence, f"{licence} License", *aliases])
        )
        rows += [
            (licence, category, text)
            for text in (f"SPDX-License-Identifier: {licence}", *notices)
        ]
    return create_report_df(spark, rows, "licence string, category string, text string")


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, and every contiguous span of its lines, against the catalogue.

    Each output row has `doc_id`, `text_digest` (SHA-256 of the canonical text), `licences`, their most restrictive
    `category`, and `matches`: 1-based `first_line` and `last_line`, `is_entire` and `licence`. A text listed under
    several licences in the catalogue matches all of them.

    Documents and catalogue entries whose text is null or has no canonical words never match. `category` is null when
    there is no match. Rows with the same id and text are deduplicated; the id may be null.
    """
    catalogue = (
        load_licence_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    canonical = make_row_udf(
        lambda: lambda text: b"".join(_canonical_lines(text)), "binary"
    )(to_utf8_bytes())
    known_texts = materialize(
        catalogue.select("licence", "category", canonical.alias("text")).where(
            F.length("text") > 0
        )
    )
    known_digests = materialize(
        known_texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        .drop("text")
        .distinct()
    )

    prefilter = _Sieve.of(known_texts)
    digests = make_row_udf(lambda: prefilter.digests, _PARTS_SCHEMA)(
        to_utf8_bytes()
    ).alias("digested")
    hashed_docs = docs.select(
        "doc_id", F.xxhash64(text_of()).alias("text_hash"), digests
    )
    spans = hashed_docs.select(
        "doc_id", "text_hash", "digested.text_digest", F.inline_outer("digested.parts")
    )
    is_match = F.col("licence").isNotNull()
    # Keep the full-text row even when unmatched, so every document appears in the output.
    joined = spans.join(known_digests, "digest", "left").where(
        is_match | F.coalesce("is_entire", F.lit(True))
    )
    match = F.when(
        is_match, F.struct("first_line", "last_line", "is_entire", "licence")
    )
    ranked_category = F.struct(
        F.array_position(F.lit(list(CATEGORIES)), F.col("category")), "category"
    )
    return (
        joined.groupBy("doc_id", "text_hash", "text_digest")
        .agg(
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.max(ranked_category).category.alias("category"),
            F.sort_array(F.collect_set(match)).alias("matches"),
        )
        .drop("text_hash")
    )


@dataclass(frozen=True)
class _Sieve:
    """A prefilter that selects line spans with the prefix and length of a known text, so few spans need a digest.

    Both are stored as hash buckets, so its size is bounded and a huge catalogue only adds false positives.
    """

    opening_bytes: int
    longest: int
    openings: frozenset[int]
    lengths: frozenset[int]

    @classmethod
    def of(cls, known_texts: DataFrame) -> "_Sieve":
        min_len, max_len = (
            n or 0
            for n in known_texts.agg(
                F.min(F.length("text")), F.max(F.length("text"))
            ).first()
        )
        prefix_hash = F.crc32(F.substring("text", 1, min_len))
        buckets = (
            F.collect_set(value % _PREFILTER_BUCKETS)
            for value in (prefix_hash, prefix_hash + F.length("text"))
        )
        return cls(min_len, max_len, *map(frozenset, known_texts.agg(*buckets).first()))

    def digests(self, text: bytes) -> tuple[str, list[tuple[int, int, bool, bytes]]]:
        """Return a text's digest and its candidate spans: the full text and any spans that pass the prefilter."""
        lines = {
            line_num: line
            for line_num, line in enumerate(_canonical_lines(text), 1)
            if line
        }
        line_nums = list(lines)
        canonical = b"".join(lines.values())
        offsets = [0, *accumulate(map(len, lines.values()))]
        spans = {(0, len(lines))} if lines else set()
        for first, start in enumerate(offsets):
            if (
                prefix_hash := crc32(canonical[start : start + self.opening_bytes])
                % _PREFILTER_BUCKETS
            ) in self.openings:
                ends = range(first + 1, bisect_right(offsets, start + self.longest))
                spans |= {
                    (first, end)
                    for end in ends
                    if (prefix_hash + offsets[end] - start) % _PREFILTER_BUCKETS
                    in self.lengths
                }
        return sha256(canonical).hexdigest(), [
            (
                line_nums[a],
                line_nums[b - 1],
                b - a == len(lines),
                sha256(canonical[offsets[a] : offsets[b]]).digest(),
            )
            for a, b in spans
        ]


def _canonical_lines(text: bytes) -> Iterator[bytes]:
    """Yield each line's canonical words, concatenated without separators. Copyright notices yield empty bytes."""
    is_copyright = False
    for line in (
        unicodedata.normalize("NFKC", text.decode(errors="replace"))
        .casefold()
        .split("\n")
    ):
        marker = _LIST_MARKER.match(line)
        words = _WORD.findall(line, marker.end() if marker else 0)
        canonical = "".join(map(_SPELLING_VARIANTS.get, words, words)).encode()
        is_copyright = bool(_COPYRIGHT_LINE.match(line)) or (
            is_copyright and canonical == b"allrightsreserved"
        )
        yield b"" if is_copyright else canonical
