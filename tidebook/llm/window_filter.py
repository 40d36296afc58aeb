"""A Bloom filter over a benchmark's word windows (n-grams) that rules out non-matching texts in a single pass.

It has no false negatives and a false positive rate of about one in a billion per window. Its size is capped, so
beyond roughly 20 million windows the false positive rate rises and fewer texts are ruled out.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm import packets

# All bits of a window fall in one 64 kB page, so tasks build pages independently. MAX_PAGES pages take 128 MB.
_PAGE_BITS = 1 << 19
MAX_PAGES = 2048
_BITS_PER_WINDOW = 50
_NUM_PROBES = 16


@dataclass(frozen=True)
class WindowFilter:
    """A blocked Bloom filter. `widths` holds the window sizes in words, and `pages` holds the bit arrays."""

    widths: frozenset[int]
    pages: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, max_pages: int = MAX_PAGES) -> "WindowFilter":
        """Build a filter from distinct windows, each with a `width` and a `hash` from `hash_windows`."""
        num_windows, widths = windows.agg(F.count("*"), F.collect_set("width")).first()
        num_pages = min(num_windows * _BITS_PER_WINDOW // _PAGE_BITS + 1, max_pages)
        by_page = windows.select(
            F.pmod("hash", num_pages).alias("page"), "hash"
        ).groupBy("page")
        pages_table = by_page.applyInArrow(
            _build_bloom_page, "page long, bits binary"
        ).toArrow()
        pages = np.zeros((num_pages, _PAGE_BITS // 8), np.uint8)
        for page, bits in zip(*pages_table.columns, strict=True):
            pages[page.as_py()] = np.frombuffer(bits.as_buffer(), np.uint8)
        return cls(frozenset(widths), pages)

    def may_match(self, text: bytes) -> bool:
        """Return whether the text may contain an indexed window. False guarantees that it contains none."""
        hashes = hash_windows(text, self.widths)
        for probe in range(_NUM_PROBES):
            positions = _bit_positions(hashes, probe)
            hashes = hashes[
                (self.pages[hashes % len(self.pages), positions // 8] >> positions % 8)
                % 2
                == 1
            ]
            if not len(hashes):
                return False
        return True


def hash_windows(text: bytes, widths: Collection[int]) -> np.ndarray:
    """Hash every word n-gram whose length is in `widths`."""
    ngram_hashes = word_hashes = packets.hash_words(text)
    hash_arrays = [word_hashes[:0]]
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            hash_arrays.append(ngram_hashes)
        ngram_hashes = packets.extend(ngram_hashes[:-1], word_hashes[width:])
    return np.concatenate(hash_arrays).view(np.int64)


def _bit_positions(hashes: np.ndarray, probe: int) -> np.ndarray:
    return (packets.mix64(hashes.view(np.uint64) + probe) % _PAGE_BITS).view(np.int64)


def _build_bloom_page(windows: pa.Table) -> pa.Table:
    hashes = windows["hash"].to_numpy()
    bits = np.zeros(_PAGE_BITS, bool)
    for probe in range(_NUM_PROBES):
        bits[_bit_positions(hashes, probe)] = True
    return pa.table(
        {
            "page": windows["page"][:1],
            "bits": [np.packbits(bits, bitorder="little").tobytes()],
        }
    )
