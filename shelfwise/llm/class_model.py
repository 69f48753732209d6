"""A class-based language model in the manner of Brown et al. (1992).

The probability of a word is that of its class after the class before it, times
that of the word within its class.

1. The exchange algorithm clusters the most frequent words, and all others by how
   they end, moving each of these units to the class that raises the likelihood of
   the corpus most, until none moves.
2. Every other word then gets the class that suits the classes beside it best, over
   all places where it stands. Words never seen take the class that most words
   with their ending have.
3. Steps from class to class are counted with these classes.

Counts and classes of all words stay in a table: most tokens are read with those of
``KNOWN_WORDS`` frequent words, and only the others are joined with the table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.repeats import document_key
from shelfwise.llm.tables import written
from shelfwise.llm.words import TextSlice, find_words, hash_spans, mix, text_slices

CLASSES = 64
FREQUENT_WORDS = 768
ENDINGS = 255
ENDING_BYTES = 3
"""The exchange algorithm sees one unit for the end of a text, one a frequent word, and one for
each hash of the last bytes of all other words."""

KNOWN_WORDS = 300_000
_SMOOTHING = 0.05

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Tokens:
    """Hash and ending of each word of a slice, in order, and the words of each text."""

    hashes: np.ndarray
    endings: np.ndarray
    rows: np.ndarray


def read_tokens(texts: TextSlice) -> Tokens:
    data, words = _LOWER[texts.data], find_words(texts)
    ends = hash_spans(data, np.maximum(words.ends - ENDING_BYTES, words.starts), words.ends) if len(words.ends) else words.ends
    return Tokens(hash_spans(data, words.starts, words.ends).view(np.int64), (ends % ENDINGS).astype(np.int32), words.rows)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text"), 1 << 23):
            words, count = np.unique(read_tokens(texts).hashes, return_counts=True)
            yield pa.record_batch([pa.array(words), pa.array(count)], ["word", "n"])


def in_line(tokens: Tokens, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the tokens of all texts, each text after a 0, with one more 0 at the end; and where each token is."""
    texts = len(tokens.rows) - 1
    line = np.zeros(len(values) + texts + 1, np.int64)
    at = np.arange(len(values)) + np.repeat(np.arange(texts), np.diff(tokens.rows)) + 1
    line[at] = values
    return line, at


def find(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash is in the sorted words, and whether it is there."""
    if not len(words):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return at, words[at] == hashes


@dataclass
class Units:
    """Which unit a word belongs to: 0 ends a text, then frequent words, then endings."""

    frequent: np.ndarray  # sorted hashes

    @property
    def count(self) -> int:
        return 1 + len(self.frequent) + ENDINGS

    def of(self, tokens: Tokens) -> np.ndarray:
        at, hit = find(self.frequent, tokens.hashes)
        return np.where(hit, 1 + at, 1 + len(self.frequent) + tokens.endings.astype(np.int64))


def _count_pairs(units: Units):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(units.count ** 2, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                tokens = read_tokens(texts)
                line, _ = in_line(tokens, units.of(tokens))
                total += np.bincount(line[:-1] * units.count + line[1:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["pair", "n"])
    return run


def _weight(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """A class for each unit, from a table of how often each unit follows each other."""
    pairs = pairs.astype(float)
    size = len(pairs)
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    group = np.empty(size, np.int64)
    group[order] = np.arange(size) % classes
    one = np.eye(classes)[group]
    after, before = pairs @ one, pairs.T @ one  # how often each class follows, and precedes, a unit
    table = one.T @ after
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            old, row, column, own = group[unit], after[unit].copy(), before[unit].copy(), pairs[unit, unit]
            row[old] -= own
            column[old] -= own
            table[old] -= row
            table[:, old] -= column
            table[old, old] -= own
            # Gain in the sum of n log n over class pairs, less that over classes, for each new class.
            with_row, with_column = table + row, table + column[:, None]
            gain = (_weight(with_row) - _weight(table)).sum(1) + (_weight(with_column) - _weight(table)).sum(0)
            corner = np.diag(table)
            gain += _weight(corner + row + column + own) + _weight(corner) - _weight(corner + row) - _weight(corner + column)
            lefts, rights = table.sum(1), table.sum(0)
            gain -= _weight(lefts + row.sum() + own + column) - _weight(lefts) + _weight(rights + column.sum() + own + row) - _weight(rights)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += row
            table[:, new] += column
            table[new, new] += own
            if new != old:
                moved += 1
                group[unit] = new
                after[:, old] -= pairs[:, unit]
                after[:, new] += pairs[:, unit]
                before[:, old] -= pairs[unit]
                before[:, new] += pairs[unit]
        if not moved:
            break
    return group


def _read_neighbours(units: Units, group: np.ndarray):
    """For each word that is not frequent, the classes before and after it wherever it stands, a byte each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text"), 1 << 23):
                tokens = read_tokens(texts)
                unit = units.of(tokens)
                line, at = in_line(tokens, group[unit])
                rest = np.flatnonzero(unit > len(units.frequent))
                order = rest[np.argsort(tokens.hashes[rest], kind="stable")]
                words = tokens.hashes[order]
                first = np.flatnonzero(np.diff(words, prepend=words[:1] ^ 1))
                beside = np.stack([line[at[order] - 1], line[at[order] + 1]], 1).astype(np.uint8)
                offsets = np.append(first, len(order)).astype(np.int32) * 2
                yield pa.record_batch([pa.array(words[first]), pa.array(tokens.endings[order[first]]), pa.Array.from_buffers(
                    pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(beside.tobytes())])], ["word", "ending", "beside"])
    return run


def _choose_classes(table: np.ndarray):
    """The class of each word that makes the classes beside it most probable; rows come sorted by word."""
    after, before = np.log(table / table.sum(0)), np.log(table / table.sum(1, keepdims=True)).T

    def rows(words, endings, n, scores):
        return pa.record_batch([pa.array(words), pa.array(endings), pa.array(n), pa.array(scores.argmax(1).astype(np.int32))], ["word", "ending", "n", "class"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the last word may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            words, beside = batch.column("word").to_numpy(), batch.column("beside")
            offsets = np.frombuffer(beside.buffers()[1], np.int32)[beside.offset:beside.offset + len(batch) + 1]
            sides = np.frombuffer(beside.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(-1, 2)
            new = np.append(True, words[1:] != words[:-1])
            size = int(new.sum())
            row = np.repeat(np.cumsum(new) - 1, np.diff(offsets) // 2)
            left, right = (np.bincount(row * CLASSES + sides[:, i], minlength=size * CLASSES).reshape(size, CLASSES) for i in (0, 1))
            found = [words[new], batch.column("ending").to_numpy()[new], left.sum(1), left @ after + right @ before]
            if last and last[0][0] == found[0][0]:
                found[2][0] += last[2][0]
                found[3][0] += last[3][0]
            elif last:
                found = [np.concatenate(both) for both in zip(last, found)]
            yield rows(*(x[:-1] for x in found))
            last = [x[-1:] for x in found]
        if last:
            yield rows(*last)
    return run


@dataclass
class WordClasses:
    """Classes of the words at hand, and of endings for all others; 0 is that of a text's end."""

    known: np.ndarray  # sorted hashes
    classes: np.ndarray
    endings: np.ndarray
    count: int = CLASSES

    def of(self, tokens: Tokens) -> np.ndarray:
        at, hit = find(self.known, tokens.hashes)
        guess = self.endings[tokens.endings]
        return np.where(hit, self.classes[at], guess) if len(self.known) else guess


@dataclass
class Steps:
    """Steps between the classes of a slice's words: those with both words at hand, and the other words."""

    line: np.ndarray
    whole: np.ndarray  # for each step, whether both its words are at hand
    others: np.ndarray  # tokens that are not at hand
    places: np.ndarray  # their places in the line
    left: np.ndarray  # the class before each of them, -1 if that word isn't at hand either
    right: np.ndarray


def read_steps(tokens: Tokens, units: WordClasses) -> Steps:
    line, at = in_line(tokens, units.of(tokens))
    others = np.flatnonzero(~find(units.known, tokens.hashes)[1])
    places = at[others]
    open_ = np.zeros(len(line), bool)
    open_[places] = True
    sides = (np.where(open_[places + i], -1, line[places + i]).astype(np.int32) for i in (-1, 1))
    return Steps(line, ~(open_[:-1] | open_[1:]), others, places, *sides)


def _first_place() -> int:
    """Places of different tasks differ."""
    return TaskContext.get().partitionId() << 42


def _count_steps(units: WordClasses):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, start = np.zeros(CLASSES ** 2, np.int64), _first_place()
        names = ["run", "place", "word", "left", "right", "n"]
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                tokens = read_tokens(texts)
                steps = read_steps(tokens, units)
                total += np.bincount((steps.line[:-1] * CLASSES + steps.line[1:])[steps.whole], minlength=len(total))
                # Words that follow each other are a run; its number is the place of its first word.
                places = start + steps.places
                runs = places[np.maximum.accumulate(np.where(steps.left >= 0, np.arange(len(places)), 0))] if len(places) else places
                yield pa.record_batch([pa.array(x) for x in (runs, places, tokens.hashes[steps.others], steps.left, steps.right, np.zeros(len(places), np.int64))], names)
                start += len(steps.line)
        pairs = np.flatnonzero(total)
        own = start + np.arange(len(pairs))
        yield pa.record_batch([pa.array(x) for x in (own, own, mix(own.view(np.uint64)).view(np.int64), (pairs // CLASSES).astype(np.int32),
                                                     (pairs % CLASSES).astype(np.int32), total[pairs])], names)
    return run


@dataclass
class ClassModel:
    """What scoring needs of the training texts; ``counts`` (word, n, class) has all their words."""

    units: WordClasses
    steps: np.ndarray  # log10 probability of a class after another, less that of the class's size
    known_counts: np.ndarray
    counts: DataFrame
    texts: int
    train_tokens: int
    distinct: int


def train(docs: DataFrame, text: str = "text") -> ClassModel:
    """A model of all words of the texts; null texts count as empty ones."""
    texts, spark = docs.select(F.col(text).alias("text")), docs.sparkSession
    most = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(most["word"].to_numpy())
    units = Units(most["word"].to_numpy()[order])
    pairs = np.zeros(units.count ** 2, np.int64)
    found = texts.mapInArrow(_count_pairs(units), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(units.count, units.count)
    n_texts = int(pairs[:, 0].sum())
    group = exchange(pairs)
    names = np.arange(CLASSES)
    names[[0, group[0]]] = group[0], 0
    group = names[group]
    one = np.eye(CLASSES)[group]

    # Frequent words keep their classes; their endings don't matter, as they are never guessed.
    frequent = spark.createDataFrame(pa.table({"word": units.frequent, "ending": np.full(len(order), -1, np.int32), "n": most["n"].to_numpy()[order],
                                               "class": group[1:1 + len(order)].astype(np.int32)}))
    others = (texts.mapInArrow(_read_neighbours(units, group), "word long, ending int, beside binary").repartition("word").sortWithinPartitions("word")
              .mapInArrow(_choose_classes(one.T @ pairs @ one + _SMOOTHING), "word long, ending int, n long, class int"))
    counts = written(others.union(frequent), "class-model")

    sums = counts.groupBy("class", "ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    of, ending, n, words = (sums[name].to_numpy() for name in ("class", "ending", "n", "words"))
    sizes = np.bincount(of, weights=n + words, minlength=CLASSES) + 1  # a word has its count and one more; one goes to words never seen
    sizes[0] += n_texts + 1
    shares = np.zeros((ENDINGS, CLASSES))
    shares[ending[ending >= 0], of[ending >= 0]] = words[ending >= 0]
    endings = np.where(shares.any(1), shares.argmax(1), group[1 + len(order):])
    most = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).select("word", "n", "class").toArrow()
    order = np.argsort(most["word"].to_numpy())
    known = WordClasses(most["word"].to_numpy()[order], most["class"].to_numpy()[order], endings)

    parts = texts.mapInArrow(_count_steps(known), "run long, place long, word long, left int, right int, n long")
    own, before = F.col("class"), F.lag("class").over(Window.partitionBy("run").orderBy("place"))
    step = lambda a, b, n: F.struct(a.alias("a"), b.alias("b"), n.alias("n"))
    steps = F.when(F.col("n") > 0, F.array(step(F.col("left"), F.col("right"), F.col("n")))).otherwise(F.array(
        step(F.when(F.col("left") < 0, F.col("before")).otherwise(F.col("left")), own, F.lit(1).cast("long")),
        step(own, F.col("right"), (F.col("right") >= 0).cast("long"))))
    found = (parts.join(counts.select("word", "class"), "word", "left").withColumn("before", before).select(F.inline(steps))
             .where("n > 0").groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow())
    table = np.full((CLASSES, CLASSES), _SMOOTHING)
    table[found["a"].to_numpy(), found["b"].to_numpy()] += found["n"].to_numpy()
    return ClassModel(known, np.log10(table / table.sum(1, keepdims=True)) - np.log10(sizes), most["n"].to_numpy()[order],
                      counts.select("word", "n", "class"), n_texts, int(n.sum()) + n_texts, int(words.sum()) + (n_texts > 0))


def _score(model: ClassModel):
    units, log_steps, known_counts, ends = model.units, model.steps, model.known_counts, model.texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "text_key", "word", "texts", "n_tokens", "n_known", "counts", "steps", "place", "left", "right", "guess"]
        start = _first_place()
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                tokens, size = read_tokens(texts), len(texts)
                steps = read_steps(tokens, units)
                row = np.repeat(np.arange(size), np.diff(tokens.rows))
                # A text's steps lead from the 0 before it to the 0 after it.
                of_step = np.repeat(np.arange(size), np.diff(tokens.rows) + 1)
                moves = np.bincount(of_step, weights=log_steps[steps.line[:-1], steps.line[1:]] * steps.whole, minlength=size)
                at, hit = find(units.known, tokens.hashes)
                logs = np.bincount(row[hit], weights=np.log10(known_counts[at[hit]] + 1), minlength=size) + np.log10(ends + 1)
                part = batch.slice(texts.first_row, size)
                docs, keys = part.column("doc").to_numpy(), part.column("text_key").to_numpy()
                own, none = steps.others, np.zeros(len(steps.others), np.int64)
                no_side = np.zeros(size, np.int32)
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in (
                    (docs, docs[row[own]]), (keys, keys[row[own]]),
                    # A text's own row joins nothing; its key only spreads such rows.
                    (mix(keys.view(np.uint64) ^ docs.view(np.uint64)).view(np.int64), tokens.hashes[own]),
                    (np.ones(size, np.int64), none), (np.diff(tokens.rows) + 1, none),
                    (np.bincount(row[hit], minlength=size) + (ends > 0), none),
                    (logs, none.astype(float)), (moves, none.astype(float)),
                    # It stands before the first word of the text.
                    (start + tokens.rows[:-1] + np.arange(size), start + steps.places), (no_side, steps.left), (no_side, steps.right),
                    (no_side, steps.line[steps.places].astype(np.int32)))], names)
                start += len(steps.line)
    return run


def score_texts(docs: DataFrame, model: ClassModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document, with log10 probabilities of its whole text.

    Tokens are the words of the text in lower case (A to Z only) and its end.
    ``n_known`` of ``n_tokens`` are in the training texts. ``base_score`` is that of
    single words, each with its count and one more; ``score`` is the model's. Null
    texts are empty ones. Rows that repeat both id and text give one row.
    """
    keyed = docs.select(document_key(doc_id, text).alias("doc"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key"), F.col(text).alias("text"))
    parts = keyed.select("doc", "text_key", "text").mapInArrow(
        _score(model), "doc long, text_key long, word long, texts long, n_tokens long, n_known long, counts double, steps double, place long, left int, right int, guess int")
    is_word = F.col("texts") == 0
    n = F.coalesce("n", F.lit(0))
    log_steps = F.from_json(F.lit(json.dumps(model.steps.ravel().tolist())), "array<double>")
    step = lambda a, b: F.get(log_steps, F.col(a) * CLASSES + F.col(b))
    before = F.lag("own").over(Window.partitionBy("doc", "text_key").orderBy("place"))
    placed = (parts.join(model.counts, "word", "left").withColumn("own", F.coalesce("class", "guess"))
              .withColumn("before", F.when(F.col("left") < 0, before).otherwise(F.col("left"))))
    sums = (placed.groupBy("doc", "text_key").agg(
        F.sum("texts").alias("texts"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(is_word, (n > 0).cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(is_word, F.log10(n + 1)).otherwise(F.col("counts"))).alias("counts"),
        F.sum(F.when(is_word, step("before", "own") + F.when(F.col("right") >= 0, step("own", "right")).otherwise(0.0)).otherwise(F.col("steps"))).alias("steps")))
    mean = lambda c: F.col(c) / F.col("texts")
    total = F.lit(float(model.train_tokens + model.distinct + 1))
    return sums.select(F.when(F.col("doc") >= F.lit(-(1 << 62)), F.col("doc")).alias("doc_id"), mean("n_tokens").cast("long").alias("n_tokens"),
                       mean("n_known").cast("long").alias("n_known"), F.lit(int(model.train_tokens)).cast("long").alias("train_tokens"),
                       (mean("counts") - mean("n_tokens") * F.log10(total)).alias("base_score"), (mean("counts") + mean("steps")).alias("score"))
