"""Remove passages that a corpus repeats, word for word.

Every run of ``window`` consecutive words of a document is an edge of a de
Bruijn graph over the corpus. Edges are never shuffled one by one: consecutive
edges that share their smallest ``ANCHOR_WORDS``-gram hash form one path piece,
and Spark groups pieces by that hash, so all occurrences of an edge meet in one
place. There an edge is compared with its first source coordinate (document id,
word position); consecutive edges that start earlier elsewhere compact to one
span, and a join by document glues the spans of all groups and cuts them from
the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.words import find_words, hash_spans, mix, ngram_hashes, ngram_rows, text_slices

ANCHOR_WORDS = 5
EDGE_BYTES = 6
"""Bytes kept of an edge's hash. Only edges with equal anchors are compared, so
48 bits tell a million different edges of one anchor apart with 99.8% certainty."""

_PIECES = "anchor long, doc long, start int, length int, edges binary"
_SPANS = "doc long, start int, length int"


def document_key(doc_id: str, text: str):
    """The id as a long; a row without one is known by its text, and sorts before all ids."""
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text).bitwiseOR(F.lit(-(1 << 63))))


def _starts_earlier(edges: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which edges, in order of their coordinates, equal one at an earlier coordinate."""
    _, first, inverse = np.unique(edges, return_index=True, return_inverse=True)
    first = first[inverse]
    return (docs != docs[first]) | (starts != starts[first])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _pieces(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("doc")
            ids = batch.column("doc").to_numpy()
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                hashes = hash_spans(texts.data, words.starts, words.ends)
                at = ngram_rows(words, window)
                if not len(at):
                    continue
                edges = ngram_hashes(hashes, window)[at]
                anchors = _window_minimum(ngram_hashes(hashes, ANCHOR_WORDS), window - ANCHOR_WORDS + 1)[at]
                row = words.row_of_word()[at]
                docs, starts = ids[texts.first_row + row], at - words.rows[row]
                # What repeats within this slice is settled here, so that a passage
                # found everywhere reaches the shuffle once a slice.
                known = _starts_earlier(edges, docs, starts)
                new = np.ones(len(at), bool)
                new[1:] = (row[1:] != row[:-1]) | (known[1:] != known[:-1]) | ((anchors[1:] != anchors[:-1]) & ~known[1:])
                first = np.flatnonzero(new)
                length = np.diff(first, append=len(at))
                settled = known[first]
                sent = edges[~known].view(np.uint8).reshape(-1, 8)[:, :EDGE_BYTES]
                ends = np.cumsum(np.where(settled, 0, length)) * EDGE_BYTES
                binary = pa.Array.from_buffers(pa.binary(), len(first), [
                    None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(sent))])
                # Settled pieces need no partner: any key that spreads them will do.
                key = np.where(settled, edges[first] ^ mix(docs[first].astype(np.uint64)), anchors[first])
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(docs[first]), pa.array(starts[first].astype(np.int32)),
                                       pa.array(length.astype(np.int32)), binary], ["anchor", "doc", "start", "length", "edges"])
    return run


def _compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of edges that start earlier, from pieces sorted by anchor and coordinate."""
    # First coordinates of the edges of the last anchor, whose pieces may go on in the next batch.
    open_anchor, open_edges, open_docs, open_starts = None, None, None, None
    for batch in batches:
        anchor, doc, start, length = (batch.column(c).to_numpy() for c in ("anchor", "doc", "start", "length"))
        binary = batch.column("edges")
        offsets = np.frombuffer(binary.buffers()[1], np.int32)[binary.offset:binary.offset + len(binary) + 1]
        raw = np.zeros(((offsets[-1] - offsets[0]) // EDGE_BYTES, 8), np.uint8)
        if len(raw):
            raw[:, :EDGE_BYTES] = np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(-1, EDGE_BYTES)
        count = np.diff(offsets) // EDGE_BYTES
        settled = count == 0
        yield pa.record_batch([pa.array(x[settled]) for x in (doc, start, length)], ["doc", "start", "length"])
        if settled.all():
            continue
        piece = np.repeat(np.arange(len(count)), count)
        docs = doc[piece]
        starts = start[piece] + np.arange(len(piece)) - (np.cumsum(count) - count)[piece]
        anchors = anchor[piece]
        edges = mix(raw.view(np.uint64)[:, 0] + mix(anchors.view(np.uint64)))
        before = 0
        if open_anchor == anchors[0]:
            before = len(open_edges)
            edges, docs, starts = (np.concatenate(x) for x in ((open_edges, edges), (open_docs, docs), (open_starts, starts)))
        earlier = _starts_earlier(edges, docs, starts)
        open_anchor = anchors[-1]
        last = np.flatnonzero(np.concatenate([np.full(before, anchors[0]), anchors]) == open_anchor)
        _, kept = np.unique(edges[last], return_index=True)
        open_edges, open_docs, open_starts = (x[last[np.sort(kept)]] for x in (edges, docs, starts))
        earlier, docs, starts = (x[before:] for x in (earlier, docs, starts))
        hit = np.flatnonzero(earlier)
        new = np.ones(len(hit), bool)
        new[1:] = (piece[hit][1:] != piece[hit][:-1]) | (np.diff(hit) != 1)
        first = np.flatnonzero(new)
        yield pa.record_batch([pa.array(docs[hit][first]), pa.array(starts[hit][first].astype(np.int32)),
                               pa.array(np.diff(first, append=len(hit)).astype(np.int32))], ["doc", "start", "length"])


def repeated_spans(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Edges that start earlier in the corpus, as spans (doc, start, length).

    ``start`` is the position of a span's first edge in words and ``length`` its
    number of edges, so a span covers ``length + window - 1`` words. Earlier means
    a smaller id, or the same document and a smaller position.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"a window needs at least {ANCHOR_WORDS} words")
    pieces = docs.select(document_key(doc_id, text).alias("doc"), F.col(text).alias("text")).mapInArrow(_pieces(window), _PIECES)
    return pieces.repartition("anchor").sortWithinPartitions("anchor", "doc", "start").mapInArrow(_compact, _SPANS)


def _cut(window: int, text_at: int):
    def cut(value: str | None, spans: np.ndarray | None) -> tuple[str | None, int, int]:
        data = (value or "").encode()
        if spans is None:
            return value, len(data.split()), 0
        texts = next(text_slices(pa.array([value])))
        words = find_words(texts)
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, spans[:, 0], 1)
        np.add.at(change, np.minimum(spans[:, 0] + spans[:, 1] + window - 1, len(words.starts)), -1)
        gone = np.cumsum(change[:-1]) > 0
        edge = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        at, kept = 0, []
        for begin, end in zip(words.starts[edge[::2]], words.ends[edge[1::2] - 1]):
            kept.append(data[at:begin])
            at = end
        kept.append(data[at:])
        return b"".join(kept).decode(), len(words.starts), int(gone.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("_spans")
            flat = spans.flatten()
            pairs = np.stack([flat.field("start").to_numpy(), flat.field("length").to_numpy()], 1)
            ends = np.cumsum(np.array(spans.value_lengths().fill_null(0), np.int64))
            rows = [cut(value, pairs[ends[i] - n:ends[i]] if n else None) for i, (value, n) in enumerate(
                zip(batch.column(text_at).to_pylist(), np.diff(ends, prepend=0)))]
            texts, n_words, n_removed = zip(*rows) if rows else ((), (), ())
            columns = batch.columns[:-1] + [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, batch.schema.names[:-1] + ["n_words", "n_removed"])
    return run


def remove_repeats(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the words that some earlier passage covers.

    A word goes if a run of ``window`` words around it also starts earlier, in a
    document with a smaller id or earlier in the same one; runs are judged on the
    input. Everything else of the text stays as it is, white space included.
    ``n_words`` and ``n_removed`` are added, replacing input columns of these names.

    A null text stays null and has no words. Texts shorter than the window never
    lose a word. Rows that repeat an id are one document: copies of a row don't
    count as earlier than each other, and what one loses all lose. Rows without
    an id are told apart by their text and come before all others.
    """
    docs = docs.drop("n_words", "n_removed")
    spans = (repeated_spans(docs, window, doc_id, text)
             .groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("start", "length")).alias("_spans")))
    joined = docs.withColumn("_doc", document_key(doc_id, text)).join(spans, "_doc", "left").select(*docs.columns, "_spans")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(_cut(window, docs.columns.index(text)), schema)
