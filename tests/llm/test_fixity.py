"""Test WARC record parsing and fixity audits, using synthetic archives and simulated corruption."""

import base64
import gzip
import hashlib
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import row_counts
from tests.llm.corpus import prose, with_conflicting_columns
from tests.made_up import make_dataframe
from tidebook.llm import warc
from tidebook.llm.fixity import TreeShape, audit, build_merkle_levels

FILE_SCHEMA = "replica string, archive string, content binary"
SMALL_TREE_SHAPE = TreeShape(range_bytes=1000, fan_out=4)


def record(number: int, block: bytes | None = None) -> bytes:
    block = prose(number, 20).encode() if block is None else block
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{number}>\r\nWARC-Target-URI: http://example.org/{number}"
        f"\r\nWARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}\r\n"
        f"content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def archive(overrides: dict[int, bytes] | None = None) -> bytes:
    return b"".join(
        (overrides or {}).get(number, record(number)) for number in range(40)
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_parses_records_with_offsets(pack):
    serialized = [
        pack(record(n, block))
        for n, block in enumerate([b"", record(99), bytes(range(256)) * 9000, b"last"])
    ]
    parsed = list(warc.records(b"".join(serialized)))
    assert [r.offset for r in parsed] == [0, *accumulate(map(len, serialized[:-1]))]
    assert [(r.record_id, r.state, r.sha256) for r in parsed] == [
        (f"<{n}>", "sound", hashlib.sha256(record_bytes).digest())
        for n, record_bytes in enumerate(serialized)
    ]


@settings(deadline=None)
@given(st.integers(0, 1500), st.integers(0, 40), st.binary(max_size=8))
def test_parser_covers_all_bytes_and_isolates_corrupt_records(
    start, length, replacement
):
    original = b"".join(
        gzip.compress(record(n), mtime=0) if n % 2 else record(n) for n in range(6)
    )
    corrupted = original[:start] + replacement + original[start + length :]
    parsed = list(warc.records(corrupted))
    assert [*(r.offset for r in parsed), len(corrupted)] == [
        0,
        *accumulate(r.length for r in parsed),
    ]
    assert sum(r.state == "sound" for r in parsed) >= 4


def test_audit_locates_each_corruption_type_in_affected_replica(spark):
    corruption_cases = {
        "sound": {},
        "flipped": {7: record(7)[:-5] + b"!\r\n\r\n"},
        "renamed": {39: record(39).replace(b"example.org", b"example.net")},
        "lost": {3: b""},
        "added": {20: record(77) + record(20)},
        "garbled": {11: b"?" + record(11)[1:]},
        "swapped": {5: record(6), 6: record(5)},
    }
    rows = [(replica, name, archive()) for name in corruption_cases for replica in "ac"]
    rows += [
        ("b", name, archive(overrides)) for name, overrides in corruption_cases.items()
    ] * 2
    rows += [
        ("a", None, record(1)),
        ("b", None, None),
        ("c", None, record(1)),
        (None, "other", b"x"),
    ]
    report = audit(
        with_conflicting_columns(make_dataframe(spark, FILE_SCHEMA, rows)),
        "abc",
        SMALL_TREE_SHAPE,
    ).collect()

    offsets = [0, *accumulate(len(record(n)) for n in range(40))]
    findings = sorted(
        (r.archive, r.replica, r.finding, r.record_id, r.offset)
        for r in report
        if r.finding != "intact"
    )
    assert findings == [
        ("", "b", "missing", "<1>", 0),
        ("added", "b", "extra", "<77>", offsets[20]),
        ("flipped", "b", "corrupt", "<7>", offsets[7]),
        ("garbled", "b", "missing", "<11>", offsets[11]),
        ("garbled", "b", "unreadable", None, offsets[11]),
        ("lost", "b", "missing", "<3>", offsets[3]),
        ("renamed", "b", "altered", "<39>", offsets[39]),
        ("swapped", "b", "moved", "<5>", offsets[5] + len(record(6))),
        ("swapped", "b", "moved", "<6>", offsets[5]),
    ]
    roots_by_archive = defaultdict(set)
    for row in report:
        roots_by_archive[row.archive].add(row.root)
    assert {name for name, roots in roots_by_archive.items() if len(roots) == 1} == {
        "sound"
    }
    assert (
        sum(row.finding == "intact" for row in report) == 2 * len(roots_by_archive) + 1
    )


def test_replica_is_intact_when_both_others_have_shifted_offsets(spark):
    rows = [
        ("a", "one", archive()),
        ("b", "one", archive({1: b""})),
        ("c", "one", archive({2: b""})),
    ]
    report = audit(make_dataframe(spark, FILE_SCHEMA, rows), "abc").select(
        "replica", "finding", "record_id"
    )
    assert set(row_counts(report)) == {
        ("a", "intact", None),
        ("b", "missing", "<1>"),
        ("c", "missing", "<2>"),
    }


def test_mismatch_between_two_on_disk_replicas_is_disputed_unless_resolved_by_digest(
    spark, tmp_path
):
    overrides = {
        1: record(1).replace(b"resource", b"metadata"),
        2: record(2)[:-5] + b"!\r\n\r\n",
    }
    for replica, content in (("here", archive()), ("there", archive(overrides))):
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "one.warc").write_bytes(content)
        (tmp_path / replica / "notes.txt").write_text(replica)
    replica_dirs = {replica: str(tmp_path / replica) for replica in ("here", "there")}
    report = audit(warc.read_replicas(spark, replica_dirs), list(replica_dirs))
    assert set(
        row_counts(report.select("replica", "finding", "record_id", "n_records"))
    ) == {
        ("here", "disputed", "<1>", 40),
        ("there", "disputed", "<1>", 40),
        ("there", "corrupt", "<2>", 40),
    }


def test_merkle_root_is_independent_of_segmentation_and_other_archives(spark):
    offsets = [0, *accumulate(len(record(n)) for n in range(9))]
    segments = [("a", "small", record(n), offsets[n]) for n in range(9)] + [
        ("a", "large", archive(), None)
    ]
    roots = [
        build_merkle_levels(warc.hash_records(files_df), SMALL_TREE_SHAPE)[-1]
        .where("archive = 'small'")
        .collect()
        for files_df in (
            make_dataframe(spark, f"{FILE_SCHEMA}, segment_offset bigint", segments),
            make_dataframe(
                spark, FILE_SCHEMA, [("a", "small", b"".join(map(record, range(9))))]
            ),
        )
    ]
    assert roots[0] == roots[1]
    assert [root.n_records for root in roots[0]] == [9]


def test_empty_input_returns_empty_report(spark):
    assert audit(make_dataframe(spark, FILE_SCHEMA, []), "ab").collect() == []
