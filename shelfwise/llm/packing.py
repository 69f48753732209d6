"""Pack documents into training sequences of several context sizes.

Documents are tokenized and packed where they are read, with no shuffle: a task
holds one pool of about ``POOL_TOKENS`` tokens at a time. Each document goes to
the smallest context size that holds it. Sequences of a size start with its
longest document; the gap is filled with the longest shorter documents that fit,
and what is then left with the beginning of one more. So all sequences are full
but the last one of a task.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.encoding import encoder
from shelfwise.llm.words import text_slices

POOL_TOKENS = 1 << 21

_PIECES = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long, "
           "context_size int, step_group long")


class Pool:
    """Pieces of documents, as (document, start, length), by their length."""

    def __init__(self):
        self.by_length: dict[int, list[tuple]] = defaultdict(list)
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, document, start: int, length: int) -> None:
        if not self.by_length[length]:
            insort(self.lengths, length)
        self.by_length[length].append((document, start, length))
        self.tokens += length

    def take(self, at: int) -> tuple:
        length = self.lengths[at]
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            del self.lengths[at]
        self.tokens -= length
        return piece

    def fill(self, size: int) -> list[tuple]:
        """One sequence of ``size`` tokens, or of all that is left."""
        pieces, gap = [], size
        while gap and self.lengths:
            at = bisect_right(self.lengths, gap) - 1
            if at >= 0:
                pieces.append(self.take(at))
                gap -= pieces[-1][2]
            else:
                document, start, length = self.take(0)
                pieces.append((document, start, gap))
                self.add(document, start + gap, length - gap)
                gap = 0
        return pieces


def pack(pool: Pool, sizes: tuple[int, ...], last: bool) -> list[tuple[int, list[tuple]]]:
    """Sequences as (context size, pieces); without ``last``, what fills none stays in the pool."""
    sequences = []
    while pool.lengths:
        longest = pool.lengths[-1]
        size = next((s for s in sizes if longest <= s), sizes[-1])
        if longest > size:
            document, start, length = pool.take(-1)
            sequences.append((size, [(document, start, size)]))
            pool.add(document, start + size, length - size)
            continue
        if pool.tokens < size:
            # Too little for a sequence of its own size: full smaller ones, then the rest.
            if not last:
                break
            size = next((s for s in reversed(sizes) if s <= pool.tokens), sizes[-1])
        sequences.append((size, pool.fill(size)))
    return sequences


def balanced_groups(costs: np.ndarray, group_size: int) -> np.ndarray:
    """A group for each sequence: dealt by falling cost, forth and back, so that groups weigh alike."""
    groups = max(len(costs) // group_size, 1)
    turn, place = np.divmod(np.arange(len(costs)), groups)
    dealt = np.empty(len(costs), np.int64)
    dealt[np.argsort(-costs, kind="stable")] = np.where(turn % 2, groups - 1 - place, place)
    return dealt


def _packed(tokenizer: str, sizes: tuple[int, ...], end_token: int, group_size: int):
    def table(sequences: list[tuple[int, list[tuple]]], sequence: int, group: int) -> tuple[pa.RecordBatch, int]:
        context = np.array([s for s, _ in sequences])
        costs = np.array([sum(p[2] ** 2 for p in pieces) for _, pieces in sequences], float)
        steps = np.zeros(len(sequences), np.int64)
        for size in sizes:
            at = np.flatnonzero(context == size)
            if len(at):
                steps[at] = group + balanced_groups(costs[at], group_size)
                group = int(steps[at].max()) + 1
        flat = [p for _, pieces in sequences for p in pieces]
        counts = np.array([len(pieces) for _, pieces in sequences])
        length = np.array([p[2] for p in flat], np.int64)
        ends = np.cumsum(length)
        of = np.repeat(np.arange(len(sequences)), counts)
        begin = (ends - length)[np.cumsum(counts) - counts]
        ids = np.concatenate([d[1][start:start + n] for d, start, n in flat])
        binary = pa.Array.from_buffers(pa.binary(), len(flat), [
            None, pa.py_buffer((np.concatenate([[0], ends]) * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
        columns = [pa.array([d[0] for d, _, _ in flat], pa.int64()), pa.array([s for _, s, _ in flat], pa.int64()), pa.array(length), binary,
                   pa.array([len(d[1]) for d, _, _ in flat], pa.int64()), pa.array(sequence + of), pa.array(ends - length - begin[of]),
                   pa.array(context[of], pa.int32()), pa.array(steps[of])]
        return pa.record_batch(columns, [c.split()[0] for c in _PIECES.split(", ")]), group

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        sequence = group = TaskContext.get().partitionId() << 32
        pool = Pool()

        def sequences(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, group
            made = pack(pool, sizes, last)
            for i in range(0, len(made), 4096):
                batch, group = table(made[i:i + 4096], sequence, group)
                sequence += len(made[i:i + 4096])
                yield batch

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for texts in text_slices(batch.column("text"), 1 << 22):
                ids, borders = encode(texts)
                for i in range(len(texts)):
                    document = names[texts.first_row + i], np.append(ids[borders[i]:borders[i + 1]], np.uint32(end_token))
                    pool.add(document, 0, len(document[1]))
                if pool.tokens >= POOL_TOKENS:
                    yield from sequences(last=False)
        yield from sequences(last=True)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, sizes: tuple[int, ...] = (256, 512, 1024, 2048), end_token: int = 1,
                   group_size: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents, placed in sequences of the context ``sizes``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file, present on
    every machine. A document is its tokens and then ``end_token``; a null or empty
    text is the end token alone. Each piece has its document's id, the tokens before
    it there (``start``), its ``length`` and ``token_ids`` (little-endian unsigned
    32-bit numbers), the whole document's ``doc_tokens``, and its ``sequence_id``
    and ``offset`` there. Sequences of one ``step_group`` have one ``context_size``
    and, as groups, nearly equal attention cost: ``group_size`` of them or a few
    more, fewer if a task has fewer. Only the last sequence of a task may be short.

    Null and repeated ids are allowed: every row is a document of its own.
    """
    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(_packed(tokenizer, tuple(sorted(sizes)), end_token, group_size), _PIECES)
