"""Join documents whose word n-grams overlap: exact Jaccard similarity behind MinHash bands.

1. Each document's n-gram set gets MinHash bands; equal sets are one class with
   its smallest id as representative.
2. Band values are shuffled without texts. Of all bands that hold the same
   representatives one is kept, so a pair of near copies meets once, not once a band.
3. Texts of representatives that share a band meet there; every pair is verified
   on its full n-gram sets, counted where it first meets, and never emitted: a
   task returns its number of links and one group member for each representative.
   Large bands are split into blocks, and each pair of blocks is a task's work.
4. Links join into groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.repeats import document_key
from shelfwise.llm.tables import connected_components, written
from shelfwise.llm.words import TextSlice, find_words, hash_spans, mix, ngram_hashes, ngram_rows, text_slices

BLOCK_NGRAMS = 1 << 20
"""N-grams of one block of a large band: bounds what a task compares at once."""

_LETTER_OR_DIGIT = np.ones(256, bool)
_LETTER_OR_DIGIT[:128] = [chr(c).isalnum() for c in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def choose_bands(threshold: float, recall: float, max_hashes: int = 256) -> tuple[int, int]:
    """(bands, rows): the most rows a band, so the fewest false candidates, with
    which a pair at the threshold shares a band with the wanted probability."""
    best = None
    for rows in range(1, max_hashes + 1):
        miss = 1 - threshold ** rows
        bands = 1 if miss <= 0 else math.ceil(math.log(1 - recall) / math.log(miss))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"no bands of {max_hashes} hashes reach a recall of {recall}")
    return best


def ngrams(texts: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes of the texts of a slice, and where each text's begin.

    Words are compared in lower case and without punctuation around them; a text
    of fewer words than ``size`` has one n-gram, all its words.
    """
    words = find_words(texts)
    starts, ends = words.starts.copy(), words.ends.copy()
    kept = np.flatnonzero(_LETTER_OR_DIGIT[texts.data])
    if len(kept):
        for edge, last, side in ((starts, starts, "left"), (ends, ends - 1, "right")):
            at = np.flatnonzero(~_LETTER_OR_DIGIT[texts.data[last]])
            if side == "left":
                edge[at] = kept[np.minimum(np.searchsorted(kept, starts[at]), len(kept) - 1)]
            else:
                edge[at] = kept[np.maximum(np.searchsorted(kept, ends[at]) - 1, 0)] + 1
        bare = (starts >= ends) | (starts < words.starts) | (ends > words.ends) | (starts >= words.ends)
        starts[bare], ends[bare] = words.starts[bare], words.ends[bare]
    hashes = hash_spans(_LOWER[texts.data], starts, ends)
    at = ngram_rows(words, size)
    counts = np.maximum(words.counts - size + 1, 0)
    found = ngram_hashes(hashes, size)[at]
    short = np.flatnonzero((words.counts > 0) & (counts == 0))
    if len(short):
        whole = np.array([ngram_hashes(hashes[words.rows[i]:words.rows[i + 1]], words.counts[i])[0] for i in short], np.uint64)
        found = np.insert(found, (np.cumsum(counts) - counts)[short], whole)
        counts[short] = 1
    return found, np.concatenate([[0], np.cumsum(counts)])


def _signatures(size: int, bands: int, rows: int):
    multipliers = np.random.default_rng(11).integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc")
            for texts in text_slices(batch.column("text")):
                found, borders = ngrams(texts, size)
                counts = np.diff(borders)
                full = np.flatnonzero(counts)
                values = np.zeros((len(texts), bands), np.uint64)
                sets = np.zeros((len(texts), 2), np.uint64)
                distinct = np.zeros(len(texts), np.int32)
                if len(full):
                    row = np.repeat(np.arange(len(counts)), counts)
                    order = np.lexsort((found, row))
                    row, sorted_found = row[order], found[order]
                    new = np.ones(len(row), bool)
                    new[1:] = (row[1:] != row[:-1]) | (sorted_found[1:] != sorted_found[:-1])
                    row, found = row[new], sorted_found[new]
                    distinct = np.bincount(row, minlength=len(texts)).astype(np.int32)
                    first = (np.cumsum(distinct) - distinct)[full]
                    sets[full, 0] = np.add.reduceat(found, first)
                    sets[full, 1] = np.add.reduceat(mix(found), first)
                    low = found.astype(np.uint32)
                    for i, multiplier in enumerate(multipliers):
                        smallest = np.minimum.reduceat((low ^ (multiplier >> np.uint32(7))) * multiplier, first)
                        values[full, i // rows] = mix(values[full, i // rows] + smallest + np.uint64(i + 1))
                lists = pa.ListArray.from_arrays(np.arange(0, bands * len(texts) + 1, bands, dtype=np.int32), values.ravel().view(np.int64))
                yield pa.record_batch([docs.slice(texts.first_row, len(texts)), *(pa.array(sets[:, k].view(np.int64)) for k in (0, 1)),
                                       pa.array(distinct), lists], ["doc", "set_a", "set_b", "n_ngrams", "bands"])
    return run


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of each tile in turn; a tile may go on in the next batch."""
    key, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            new = row["bucket"], row["low"], row["high"]
            if new != key:
                if rows:
                    yield rows
                key, rows = new, []
            if not rows or rows[-1]["doc"] != row["doc"]:
                rows.append(row)
    if rows:
        yield rows


def _verify(size: int, threshold: float, bands: int):
    def links_of(tile: list[dict]) -> list[tuple[int, int, int]]:
        n = len(tile)
        if n < 2:
            return []
        docs, copies, block = (np.array([r[c] for r in tile]) for c in ("doc", "copies", "block"))
        meets = np.zeros((n, bands), np.int64)
        for i, row in enumerate(tile):
            for x in row["buckets"]:
                meets[i, x["band"]] = x["value"]
        band = int(np.flatnonzero(meets[0] == tile[0]["bucket"])[0])
        sets = []
        for texts in text_slices(pa.array([r["text"] for r in tile], pa.large_string())):
            found, borders = ngrams(texts, size)
            sets += [np.unique(found[a:b]) for a, b in zip(borders[:-1], borders[1:])]
        sizes = np.array([len(s) for s in sets])
        found, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
        order = np.argsort(found, kind="stable")
        found, owner = found[order], owner[order]
        across = tile[0]["low"] != tile[0]["high"]
        group, links = np.arange(n), np.zeros(n, np.int64)
        for i in range(n - 1):
            begin, end = np.searchsorted(found, sets[i]), np.searchsorted(found, sets[i], "right")
            count = end - begin
            at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
            shared = np.bincount(owner[at], minlength=n)
            near = shared >= threshold * (sizes + sizes[i] - shared) - 1e-9
            near[:i + 1] = False
            if across:
                near &= block != block[i]
            others = np.flatnonzero(near)
            # Counted in the first of the bands where the two meet.
            same = (meets[others, :band] == meets[i, :band]) & (meets[i, :band] != 0)
            others = others[~same.any(1)]
            if len(others):
                links[i] += copies[others].sum()
                links[others] += copies[i]
                joined = np.unique(np.append(group[others], group[i]))
                group[np.isin(group, joined)] = joined[0]
        linked = np.flatnonzero(links)
        return list(zip(docs[linked].tolist(), docs[group[linked]].tolist(), links[linked].tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for tile in _tiles(batches):
            ready += links_of(tile)
            if len(ready) > 10_000:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*ready)], ["a", "b", "links"])
                ready = []
        if ready:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*ready)], ["a", "b", "links"])
    return run


def near_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if their sets of word n-grams have a Jaccard
    similarity of at least ``threshold``; ``n_links`` counts a document's links,
    copies included. ``class_id`` is the smallest id among all documents that
    links connect. ``recall`` is the chance to find a link right at the
    threshold; closer pairs are found more surely, and no link is ever wrong.

    Null texts and texts without words have no links. A row without an id keeps
    its null and may be the smallest of its class, under a negative number made
    from its text. Repeated rows are copies of each other.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(document_key(doc_id, text).alias("doc"), F.col(text).alias("text"))
    signed = written(texts.mapInArrow(_signatures(size, bands, rows), "doc long, set_a long, set_b long, n_ngrams int, bands array<long>"),
                     "near-copies")
    sets = (signed.where("n_ngrams > 0").groupBy("set_a", "set_b")
            .agg(F.min("doc").alias("first_doc"), F.count("*").alias("copies"), F.first("n_ngrams").alias("n_ngrams"), F.first("bands").alias("bands")))
    entries = sets.select("first_doc", "copies", "n_ngrams", F.posexplode("bands").alias("band", "value"))
    shared = (entries.groupBy("band", "value")
              .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("first_doc")).alias("who"), F.sum("n_ngrams").alias("total"))
              .where("members > 1")
              .groupBy("who", "members", "total").agg(F.min(F.struct("band", "value")).alias("kept"))
              .select("kept.*", F.ceil(F.col("total") / BLOCK_NGRAMS).cast("int").alias("blocks")))
    members = (entries.join(shared, ["band", "value"])
               .groupBy("first_doc", "copies").agg(F.collect_list(F.struct("band", "value", "blocks")).alias("buckets")))
    block = F.pmod(F.xxhash64("doc"), F.col("at.blocks")).cast("int")
    tiles = (texts.join(members, F.col("doc") == F.col("first_doc"))
             .select("doc", "copies", "buckets", "text", F.explode("buckets").alias("at"))
             .withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)))
             .select(F.col("at.value").alias("bucket"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "doc", "copies", "buckets", "text"))
    links = written(tiles.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "doc")
                    .mapInArrow(_verify(size, threshold, bands), "a long, b long, links long"), "near-copies")
    roots = connected_components(links.select("a", "b"))
    found = (links.groupBy(F.col("a").alias("first_doc")).agg(F.sum("links").alias("links"))
             .join(roots.withColumnRenamed("node", "first_doc"), "first_doc", "left"))
    classes = (sets.select("set_a", "set_b", "first_doc", "copies").join(found, "first_doc", "left")
               .select("set_a", "set_b", F.coalesce("root", "first_doc").alias("class_id"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (signed.join(classes, ["set_a", "set_b"], "left")
            .select(F.when(F.col("doc") >= F.lit(-(1 << 62)), F.col("doc")).alias("doc_id"),
                    F.coalesce("class_id", "doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
