"""Words of a whole Arrow batch of texts, hashed with array operations.

A word is a maximal run of bytes that are not ASCII white space. Because those
separators are single bytes in UTF-8, words are found on the raw bytes of a
batch, with no Python object per word. A word's hash is a polynomial over its
bytes modulo 2**64, read from prefix sums and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
"""Texts are handled in slices of about this many bytes, which bounds the
working memory; a longer text is a slice of its own."""

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class TextSlice:
    """Consecutive texts of a batch: their UTF-8 bytes end to end and where each begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of an Arrow column in slices; null texts count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a slice; ``rows[i]:rows[i + 1]`` are the words of text i."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def find_words(texts: TextSlice, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are not separators, within each text."""
    size = len(texts.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(texts.offsets), np.int64))
    gap = separators[texts.data]
    begins = np.empty(size, bool)
    begins[0] = True
    begins[1:] = gap[:-1]
    begins[texts.offsets[texts.offsets < size]] = True
    stops = np.empty(size, bool)
    stops[:-1] = begins[1:] | gap[1:]
    stops[-1] = True
    inside = ~gap
    starts = np.flatnonzero(begins & inside)
    ends = np.flatnonzero(stops & inside) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes."""
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive word hashes, text borders ignored."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total *= np.uint64(_BASE)
        total += hashes[i:i + count]
    return mix(total)


def ngram_rows(words: Words, size: int) -> np.ndarray:
    """Which of the runs of ``ngram_hashes`` lie within one text, as positions of their first word."""
    counts = np.maximum(words.counts - size + 1, 0)
    first = np.repeat(words.rows[:-1] - (np.cumsum(counts) - counts), counts)
    return first + np.arange(len(first))
