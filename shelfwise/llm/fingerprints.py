"""Fingerprints of documents that change only where the text does.

A rolling hash over seven bytes marks borders in a text, so an edit moves only the
borders near it. Each chunk between borders gives one character; a fingerprint is
``size:chunks:chunks of twice the size``, where the block size (the mean chunk)
grows with the text so that at most 64 chunks remain. Two fingerprints whose block
sizes are equal, or one twice the other, are compared by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.words import BYTE_VALUES, TextSlice, hash_spans, text_slices

WINDOW = 7
SMALLEST_BLOCK = 3
CHUNKS = 64
SHARED_RUN = 4
"""Unequal fingerprints that share no run of so many chunks are unlike: chance makes shorter ones."""

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_TABLE = BYTE_VALUES.astype(np.uint32)


def rolling_hashes(texts: TextSlice) -> np.ndarray:
    """For each byte the hash of the window that ends there; the highest value where a text has no whole window."""
    size = len(texts.data)
    values = _TABLE[texts.data]
    total = np.zeros(max(size - WINDOW + 1, 0), np.uint32)
    for i in range(WINDOW):
        total *= np.uint32(0x01000193)
        total += values[i:i + len(total)]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x85EBCA6B)
    total ^= total >> np.uint32(13)
    hashes = np.full(size, 0xFFFFFFFF, np.uint32)
    hashes[WINDOW - 1:] = total
    first = texts.offsets[:-1, None] + np.arange(WINDOW - 1)
    hashes[first[first < texts.offsets[1:, None]]] = 0xFFFFFFFF
    return hashes


def _limit(block: int) -> int:
    return (1 << 32) // block


def _borders(at: np.ndarray, hashes: np.ndarray, block: int, chunks: int, begin: int, end: int) -> np.ndarray:
    """Begins of the chunks and the end; what exceeds the number of chunks is part of the last."""
    cuts = at[hashes < _limit(block)][:chunks - 1] + 1
    return np.concatenate([[begin], cuts[cuts < end], [end]])


def fingerprints(texts: TextSlice) -> list[str]:
    """The fingerprint of each text of a slice."""
    hashes = rolling_hashes(texts)
    lengths = np.diff(texts.offsets)
    blocks = SMALLEST_BLOCK << np.ceil(np.log2(np.maximum(lengths / (SMALLEST_BLOCK * CHUNKS), 1))).astype(np.int64)
    # Borders for half the expected block size, in case that one gives too few chunks.
    marks = np.flatnonzero(hashes < np.repeat(_limit(1) // np.maximum(blocks // 2, SMALLEST_BLOCK), lengths))
    first = np.searchsorted(marks, texts.offsets)
    parts, sizes = [], []
    for i, block in enumerate(blocks.tolist()):
        begin, end = int(texts.offsets[i]), int(texts.offsets[i + 1])
        at = marks[first[i]:first[i + 1]]
        known = max(block // 2, SMALLEST_BLOCK)
        while block > SMALLEST_BLOCK and np.count_nonzero(hashes[at] < _limit(block)) < CHUNKS // 2 - 1:
            block //= 2
            if block < known:
                at = begin + np.flatnonzero(hashes[begin:end] < _limit(block))
        sizes.append(block)
        parts += [_borders(at, hashes[at], block, CHUNKS, begin, end), _borders(at, hashes[at], 2 * block, CHUNKS // 2, begin, end)]
    starts, ends = np.concatenate([p[:-1] for p in parts]), np.concatenate([p[1:] for p in parts])
    letters = _LETTERS[hash_spans(texts.data, starts, ends) >> np.uint64(58)].tobytes().decode()
    result, at = [], 0
    for i, block in enumerate(sizes):
        if lengths[i]:
            a, b = at + len(parts[2 * i]) - 1, at + len(parts[2 * i]) + len(parts[2 * i + 1]) - 2
            result.append(f"{block}:{letters[at:a]}:{letters[a:b]}")
        else:
            result.append(f"{SMALLEST_BLOCK}::")
        at += len(parts[2 * i]) + len(parts[2 * i + 1]) - 2
    return result


def edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Levenshtein distances of many pairs of short strings at once."""
    if not left:
        return np.zeros(0, np.int64)
    a, b = (np.array([s.encode() for s in side], "S") for side in (left, right))
    a, b = (x.view(np.uint8).reshape(len(x), -1) for x in (a, b))
    a_size, b_size = (np.array([len(s) for s in side]) for side in (left, right))
    steps = np.arange(b.shape[1] + 1, dtype=np.int16)
    row = np.tile(steps, (len(a), 1))
    result = np.where(a_size == 0, b_size, 0)
    for i in range(a.shape[1]):
        new = row + np.int16(1)
        np.minimum(new[:, 1:], row[:, :-1] + (b != a[:, i, None]), out=new[:, 1:])
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        done = np.flatnonzero(a_size == i + 1)
        result[done] = row[done, b_size[done]]
    return result


def _share_run(a: str, b: str) -> bool:
    runs = {a[i:i + SHARED_RUN] for i in range(len(a) - SHARED_RUN + 1)}
    return any(b[i:i + SHARED_RUN] in runs for i in range(len(b) - SHARED_RUN + 1))


def likeness_of(left: list[str], right: list[str]) -> np.ndarray:
    """From 0 to 1 for each pair of fingerprints; 1 only if they are equal."""
    result = np.zeros(len(left))
    pairs: list[tuple[int, str, str]] = []
    for i, (a, b) in enumerate(zip(left, right)):
        if a == b:
            result[i] = 1.0
            continue
        (a_size, a_one, a_two), (b_size, b_one, b_two) = a.split(":"), b.split(":")
        ratio = int(a_size) / int(b_size)
        chosen = {1.0: [(a_one, b_one), (a_two, b_two)], 2.0: [(a_one, b_two)], 0.5: [(a_two, b_one)]}.get(ratio, [])
        pairs += [(i, x, y) for x, y in chosen if _share_run(x, y)]
    distances = edit_distances([p[1] for p in pairs], [p[2] for p in pairs])
    for (i, a, b), distance in zip(pairs, distances):
        result[i] = max(result[i], min(1 - distance / max(len(a), len(b)), 0.99))
    return result


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """How alike two columns of fingerprints are; null if either is."""
    known = left.notna() & right.notna()
    result = pd.Series(np.nan, index=left.index, dtype=object).where(known, None)
    result[known] = likeness_of(left[known].tolist(), right[known].tolist())
    return result.astype("Float64")


def _add(text_at: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for texts in text_slices(batch.column(text_at), 1 << 19) for f in fingerprints(texts)]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.string())], names)
    return run


def with_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """The documents with the fingerprint of their whole text in a column, which
    replaces one of the same name. Equal texts have equal fingerprints; a null text
    has that of an empty one."""
    docs = docs.drop(into)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.StringType())])
    return docs.mapInArrow(_add(docs.columns.index(text), schema.names), schema)
