"""Tests for lossless packet serialisation, batching and word hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidebook.llm import packets


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))))
def test_varints_and_hashes_round_trip_with_reordered_cells(cells):
    values = np.array([n for cell in cells for n in cell], np.int64)
    offsets = np.cumsum([0, *map(len, cells)])
    reversed_indices = pa.array(range(len(cells))[::-1], pa.int64())
    expected = [n for cell in cells[::-1] for n in cell]
    assert (
        packets.unpack_varints(
            packets.pack_varints(values, offsets).take(reversed_indices)
        ).tolist()
        == expected
    )
    hashes = packets.pack_hashes(values.view(np.uint64), offsets)
    assert (
        packets.unpack_hashes(hashes.take(reversed_indices)).view(np.int64).tolist()
        == expected
    )
    assert packets.hashes_per_cell(hashes).tolist() == list(map(len, cells))


def test_batches_respect_size_limit_except_for_oversized_items():
    assert list(packets.batched([2, 3, 1, 9, 5], lambda item: item, 5)) == [
        [2, 3],
        [1],
        [9],
        [5],
    ]


def test_hash_words_ignores_only_ascii_case_and_whitespace():
    assert (
        packets.hash_words(b"Ab\x0b c").tolist()
        == packets.hash_words(b"aB C\n").tolist()
    )
    assert len({*packets.hash_words("É é a b".encode())}) == 3
