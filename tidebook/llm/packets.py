"""Hash n-grams and pack the hashes into binary packets for shuffling.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would move several times the size of the
text. Instead, each task emits one row per destination shard, with all values for that shard packed into binary cells.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit integers bijectively to pseudorandom values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return ~(values ^ (values >> 31))


def extend(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hashes of the n-grams extended by one word."""
    return (ngram_hashes ^ (ngram_hashes >> 29)) * _MIX_MULTIPLIERS[0] + word_hashes


def batched[Item](
    items: Iterable[Item], size_of: Callable[[Item], int], max_size: int
) -> Iterator[list[Item]]:
    """Yield consecutive items in batches with a total size of at most `max_size`. Oversized items are batched alone."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_of(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_of(item)
    if batch:
        yield batch


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def deal(
    hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition hashes into shards. Return the stable sort order by shard, the non-empty shard ids and their bounds."""
    shard_ids = ((hashes >> 16) % num_shards).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    starts = run_starts(shard_ids[order])
    return (
        order,
        shard_ids[order[starts]].astype(np.int64),
        np.append(starts, len(order)),
    )


def pack_hashes(hashes: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack hashes, eight bytes each, into one binary cell per interval of `bounds`, or into one cell by default."""
    return _build_binary_array(hashes, 8 * _resolve_bounds(bounds, hashes))


def unpack_hashes(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack the hashes from all cells, preserving order."""
    return np.frombuffer(_concat_binary_array(cells), np.uint64)


def hashes_per_cell(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of hashes in each cell."""
    return pc.binary_length(cells).to_numpy() // 8


def pack_varints(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack mostly small integers into binary cells as varints: seven data bits and a continuation bit per byte."""
    remaining = values.astype(np.uint64)
    widths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << bits
    offsets = np.cumulative_sum(widths, dtype=np.int64, include_initial=True)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return _build_binary_array(data, offsets[_resolve_bounds(bounds, values)])


def unpack_varints(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the varints from all cells, preserving order."""
    data = np.frombuffer(_concat_binary_array(cells), np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values


def _resolve_bounds(bounds: np.ndarray | None, values: np.ndarray) -> np.ndarray:
    return np.array([0, len(values)]) if bounds is None else bounds


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_binary_array(cells: pa.Array | pa.ChunkedArray) -> pa.Buffer:
    combined = cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    return pc.binary_join(pa.ListArray.from_arrays([0, len(combined)], combined), b"")[
        0
    ].as_buffer()
