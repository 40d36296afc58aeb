"""Tests for licence matching and the text variations it tolerates. The copyright holders are fictional."""

import textwrap
from collections import Counter
from importlib import resources

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.made_up import make_dataframe
from tidebook.llm import queries
from tidebook.llm.licences import scan_licences

LICENCE_TEXTS_DIR = resources.files("tidebook.llm").joinpath("licence_texts")
MIT, BSD = (
    LICENCE_TEXTS_DIR.joinpath(name).read_text()
    for name in ("MIT.txt", "BSD-3-Clause.txt")
)
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_matching_ignores_formatting_but_not_wording(spark):
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“")
        .replace("fi", "ﬁ")
    )
    expected = {
        f"MIT License\n\nCopyright (c) 2031 Aldora Fisheries\n\n{MIT}": ["MIT"],
        textwrap.indent(textwrap.fill(respelled.upper(), 50), " * ").replace(
            "\n", "\r\n"
        ): ["MIT"],
        f"© 1999 Brevia\nAll rights reserved.\n{BSD.replace('1.', '(a)').replace('2.', '*')}": [
            "BSD-3-Clause"
        ],
        BSD.replace("HOLDER", "OWNER"): ["BSD-3-Clause"],
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}": ["Apache-2.0"],
        f"{prose(1, 9)}\n{MIT}{BSD}{prose(2, 9)}": ["BSD-3-Clause", "MIT"],
        MIT.replace("free of charge", "for a fee"): [],
        MIT[: len(MIT) // 2]: [],
        "Not released under the MIT License.": [],
        "Licensed under the Apache License, Version 1.0.": [],
    }
    actual = (
        scan_licences(documents(spark, enumerate(expected))).orderBy("doc_id").collect()
    )
    assert [row.licences for row in actual] == list(expected.values())
    assert actual[2].text_digest == actual[3].text_digest
    assert actual[0].matches[0].is_entire


def test_long_licences_and_standard_headers_match_as_entire_texts(spark):
    names = "Apache-2.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-3.0 MPL-2.0 Unlicense".split()
    names += ["AGPL-3.0.header", "GPL-2.0.header", "LGPL-3.0.header"]
    texts = [
        (
            name.removesuffix(".header"),
            LICENCE_TEXTS_DIR.joinpath(f"{name}.txt").read_text(),
        )
        for name in names
    ]
    texts.append(("Apache-2.0", texts[0][1].partition("APPENDIX:")[0]))
    rows = [(n, textwrap.indent(text, "# ")) for n, (_, text) in enumerate(texts)]
    for row, (licence, _) in zip(
        scan_licences(documents(spark, rows)).orderBy("doc_id").collect(),
        texts,
        strict=True,
    ):
        assert (
            row.licences
            == [match.licence for match in row.matches if match.is_entire]
            == [licence]
        )


def test_reports_notice_line_ranges_and_strictest_category(spark):
    text = f"{prose(1, 9)}\nReleased under the MIT licence\n\nThis work is licensed\nunder CC BY-NC 4.0.\n\nThe end"
    (row,) = scan_licences(documents(spark, [(1, text)])).collect()
    assert row.matches == [(2, 2, False, "MIT"), (4, 5, False, "CC-BY-NC-4.0")]
    assert row.category == "non-commercial"


def test_handles_edge_case_rows_and_catalogue_entries(spark):
    entries = [
        ("A", "copyleft", "share alike"),
        ("A", "copyleft", "Share, alike"),
        ("B", None, "share alike"),
    ]
    catalogue = make_dataframe(
        spark,
        "licence string, category string, text string",
        [*entries, ("C", "copyleft", None)],
    )
    rows = [(None, "SHARE ALIKE!")] * 2 + edge_case_rows()
    actual = scan_licences(
        with_conflicting_columns(documents(spark, rows)), catalogue
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in set(rows)
    )
    assert [(r.doc_id, r.licences, r.category) for r in actual if r.matches] == [
        (None, ["A", "B"], "copyleft")
    ]
    assert scan_licences(documents(spark, []), catalogue).collect() == []


def test_detects_all_snapshot_notices_without_false_positives(spark, corpus):
    expected = {
        doc_id: sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES})
        for doc_id, text in read_snapshot_rows(corpus, "documents", "doc_id", "text")
    }
    assert any(expected.values())
    assert (
        dict(
            queries.document_licences(spark, corpus)
            .select("doc_id", "licences")
            .collect()
        )
        == expected
    )
