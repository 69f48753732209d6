"""Token counts that follow edits without encoding whole texts again.

Each document keeps a tree over its text: a leaf is a run of pieces that a
tokenizer encodes apart (see ``encoding``), with its characters and tokens, and
each inner node is the sum of two. An edit re-encodes the leaves that it touches
and one more on either side, since a change may join white space across a border,
and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.encoding import encoder
from shelfwise.llm.words import TextSlice, text_slices

LEAF_PIECES = 32
SLICE_BYTES = 1 << 20
KNOWN_PIECES = 100_000
"""Bytes of text encoded at once, and encoded pieces kept. Workers that count tokens and
apply edits may run side by side in a task, so each holds little."""

EDITS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()),
                                  T.StructField("replacement", T.StringType())]))


def tree_sums(leaves: np.ndarray) -> np.ndarray:
    """Node i is the sum of nodes 2i and 2i + 1; the leaves are the second half, node 1 is the total."""
    n = len(leaves)
    tree = np.zeros(2 * n, np.int64)
    tree[n:] = leaves
    for i in range(n - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def update_sums(tree: np.ndarray, leaves: range, counts: np.ndarray) -> None:
    """Set some leaves and the sums above them."""
    n = len(tree) // 2
    tree[n + leaves.start:n + leaves.stop] = counts
    low, high = (n + leaves.start) // 2, (n + leaves.stop - 1) // 2
    while low:
        # Leaves may lie on two levels of the tree: children come before their parents.
        for i in range(high, low - 1, -1):
            tree[i] = tree[2 * i] + tree[2 * i + 1]
        low, high = low // 2, high // 2


def _leaves(tokenizer, texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters and tokens of each piece, and the piece with which each text begins."""
    borders, first = tokenizer.pieces(texts)
    if len(borders) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), first
    characters = np.add.reduceat((texts.data & 0xC0) != 0x80, borders[:-1], dtype=np.int64)
    return characters, tokenizer.count(texts, borders), first


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*values, np.zeros(0)]).astype(np.int32)))


def _build(path: str, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(path, KNOWN_PIECES)
        for batch in batches:
            sizes, trees = [], []
            for texts in text_slices(batch.column(text_at), SLICE_BYTES):
                characters, tokens, first = _leaves(tokenizer, texts)
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    starts = np.arange(0, b - a, LEAF_PIECES)
                    sizes.append(np.add.reduceat(characters[a:b], starts) if b > a else np.zeros(1, np.int64))
                    trees.append(tree_sums(np.add.reduceat(tokens[a:b], starts) if b > a else np.zeros(1, np.int64)))
            totals = pa.array([t[1] for t in trees], pa.int64())
            yield pa.record_batch([*batch.columns, totals, _lists(sizes), _lists(trees)], [*batch.schema.names, "n_tokens", "leaf_sizes", "token_tree"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """The documents with ``n_tokens`` and the tree behind it: ``leaf_sizes`` in
    characters and the sums ``token_tree``. Input columns of these names are
    replaced. Null and empty texts have no tokens and one empty leaf."""
    docs = docs.drop("n_tokens", "leaf_sizes", "token_tree")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType()),
                           *(T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("leaf_sizes", "token_tree"))])
    return docs.mapInArrow(_build(tokenizer, docs.columns.index(text)), schema)


def touched_leaves(ends: np.ndarray, edits: list[dict]) -> list[tuple[range, list[dict]]]:
    """Leaves to encode again, with the edits in them; ranges that overlap are one."""
    found: list[tuple[range, list[dict]]] = []
    for edit in edits:
        first = max(int(np.searchsorted(ends, edit["start"], "right")) - 1, 0)
        last = min(int(np.searchsorted(ends, edit["start"] + edit["length"])) + 2, len(ends))
        if found and first < found[-1][0].stop:
            leaves, inside = found[-1]
            found[-1] = range(min(first, leaves.start), max(last, leaves.stop)), [*inside, edit]
        else:
            found.append((range(min(first, last - 1), last), [edit]))
    return found


def _apply(path: str, names: list[str], text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(path, KNOWN_PIECES)
        for batch in batches:
            data = {c: batch.column(c).to_pylist() for c in (text, "edits")}
            sizes, trees = ([x.values.to_numpy()[a:b].astype(np.int64) for a, b in zip(x.offsets.to_numpy()[:-1], x.offsets.to_numpy()[1:])]
                            for x in (batch.column("leaf_sizes"), batch.column("token_tree")))
            regions, changed = [], []
            again = np.zeros(len(batch), np.int64)
            for row, edits in enumerate(data["edits"]):
                if not edits:
                    continue
                old, ends, new, at = data[text][row] or "", np.cumsum(sizes[row]), [], 0
                for leaves, inside in touched_leaves(ends, sorted(edits, key=lambda e: e["start"])):
                    begin, end = int(ends[leaves.start - 1]) if leaves.start else 0, int(ends[leaves.stop - 1])
                    part, inner = [], begin
                    for edit in inside:
                        part += [old[inner:edit["start"]], edit["replacement"] or ""]
                        inner = max(inner, edit["start"] + edit["length"])
                    part.append(old[inner:end])
                    regions.append("".join(part))
                    changed.append((row, leaves))
                    new += [old[at:begin], regions[-1]]
                    at = end
                data[text][row] = "".join([*new, old[at:]])
            for texts in text_slices(pa.array(regions, pa.large_string())):
                characters, tokens, first = _leaves(tokenizer, texts)
                for (row, leaves), a, b in zip(changed[texts.first_row:], first[:-1], first[1:]):
                    # The new pieces are dealt out over the same leaves.
                    cuts = a + (b - a) * np.arange(len(leaves) + 1) // len(leaves)
                    for total, target in ((np.concatenate([[0], np.cumsum(characters)]), sizes[row]), (np.concatenate([[0], np.cumsum(tokens)]), None)):
                        values = np.diff(total[cuts])
                        if target is None:
                            update_sums(trees[row], leaves, values)
                        else:
                            target[leaves.start:leaves.stop] = values
                            again[row] += values.sum()
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                text: pa.array(data[text], pa.string()), "leaf_sizes": _lists(sizes), "token_tree": _lists(trees),
                "n_tokens": pa.array([t[1] for t in trees], pa.int64()), "n_encoded": pa.array(again)}
            yield pa.record_batch([columns[c] for c in names], names)
    return run


def apply_edits(counted: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Documents of ``count_tokens`` after their ``edits``, with text, tree and count brought up to date.

    ``edits`` is an array of (start, length, replacement): characters of the text
    before any edit, none overlapping another. A null replacement deletes. Rows
    with null or no edits stay as they are. ``n_encoded`` says how many characters
    were encoded again; the column ``edits`` is gone.
    """
    fields = [f for f in counted.schema.fields if f.name not in ("edits", "n_encoded")] + [T.StructField("n_encoded", T.LongType())]
    return counted.drop("n_encoded").mapInArrow(_apply(tokenizer, [f.name for f in fields], text), T.StructType(fields))


def recount_edited(docs: DataFrame, tokenizer: str, find_edits: Callable[[str], list[dict]], text: str = "text") -> DataFrame:
    """The documents after the edits that ``find_edits`` wants for their texts, with their tokens before and after.

    Counts, edits and counts again in one pass, so that texts go to Python once. Adds n_tokens_before,
    n_edits, n_tokens and n_encoded; a null text counts as empty and stays null unless it is edited."""
    added = ("n_tokens_before", "n_edits", "n_tokens", "n_encoded")
    docs = docs.drop(*added, "edits", "leaf_sizes", "token_tree")
    fields = [*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in added)]
    edit_type = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("replacement", pa.string())]))
    text_at = docs.columns.index(text)

    def with_edits(counted: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in counted:
            edits = [find_edits(t.as_py() or "") for t in batch.column(text_at)]
            yield pa.record_batch([*batch.columns, batch.column("n_tokens"), pa.array([len(e) for e in edits], pa.int64()), pa.array(edits, edit_type)],
                                  [*batch.schema.names, "n_tokens_before", "n_edits", "edits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _apply(tokenizer, [f.name for f in fields], text)(with_edits(_build(tokenizer, text_at)(batches)))

    return docs.mapInArrow(run, T.StructType(fields))
