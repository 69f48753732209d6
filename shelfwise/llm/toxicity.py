"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Nobody confirms that a text is harmless, so the classifiers minimise the
non-negative positive-unlabelled risk of Kiryo et al. (2017): the loss of unlabelled
texts taken as harmless, less the part that toxic ones among them cause by the
class prior, never below zero. Features are chosen by how many of all unlabelled
texts have them. Spark deals a sample of the texts to several classifiers and
trains each in a task of its own; a score is their mean log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.words import TextSlice, find_words, hash_spans, mix, text_slices

CLASSIFIERS = 4
MAX_CONFIRMED = 4000
MAX_UNLABELLED = 8000
"""Texts from which one classifier learns its weights at most, chosen by hash from all."""

FEATURES = 512
_NO_LETTER = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


STEM_BYTES = 6
_HASH_BITS = 40


def _distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each (row, hash) once, in order, with where it was first seen and how often."""
    keys, first, count = np.unique((rows.astype(np.uint64) << np.uint64(_HASH_BITS)) | (hashes >> np.uint64(64 - _HASH_BITS)),
                                   return_index=True, return_counts=True)
    return keys, first, count


def evidence(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs in order: what a text's words, in lower case and letters only, say of it.

    Features are its words, and the stems (first bytes) that one, two or four of its
    different words share: a stem speaks for forms of a word never seen in training."""
    words = find_words(texts, _NO_LETTER)
    data, rows = _LOWER[texts.data], words.row_of_word()
    keys, first, _ = _distinct(rows, hash_spans(data, words.starts, words.ends))
    first = first[words.ends[first] - words.starts[first] > STEM_BYTES]
    starts = words.starts[first]
    stems, _, count = _distinct(rows[first], mix(hash_spans(data, starts, starts + STEM_BYTES)))
    low = np.uint64((1 << _HASH_BITS) - 1)
    shared = [(stems[count >= n] & ~low) | ((stems[count >= n] + np.uint64(n)) & low) for n in (1, 2, 4)]
    keys = np.unique(np.concatenate([keys, *shared]))
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64), keys & low


@dataclass
class Classifier:
    """A log-odds for each known feature, and one to start from."""

    words: np.ndarray
    weights: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
        if not len(self.words):
            return np.full(count, self.start)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return self.start + np.bincount(rows[known], weights=self.weights[at[known]], minlength=count)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def choose_features(words: np.ndarray, positive: np.ndarray, confirmed: int, rest: np.ndarray, unlabelled: int) -> np.ndarray:
    """The features, sorted, that tell confirmed texts from unlabelled ones best, from how many of each have them."""
    if not confirmed or not unlabelled:
        return words[:0]
    share, rest = positive / confirmed, rest / unlabelled
    gain = np.abs(share - rest) * np.abs(np.log((share + 1 / confirmed) / (rest + 1 / unlabelled)))
    gain[positive < max(3, 0.002 * confirmed)] = 0
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    return np.sort(words[best[gain[best] > 0]])


def fit(confirmed: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, chosen: np.ndarray, steps: int = 400, rate: float = 0.1) -> Classifier:
    """A classifier by the chosen features, of texts given as arrays of distinct features."""
    if not confirmed or not unlabelled or not len(chosen):
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))

    def table(texts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.isin(chosen, t, assume_unique=True) for t in texts]).astype(np.float32)

    p, u = table(confirmed), table(unlabelled)
    decay = 0.03 / len(p)  # the fewer examples, the less a weight may say
    weights, start = np.zeros(len(chosen), np.float32), np.log(prior / (1 - prior))
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        as_p, as_u = _sigmoid(p @ weights + start), _sigmoid(u @ weights + start)
        # Sigmoid-based log losses: -log(s) as toxic, -log(1 - s) as harmless.
        harmless = -np.log1p(-as_u + 1e-7).mean() + prior * np.log1p(-as_p + 1e-7).mean()
        toxic_part = prior * (as_p - 1) / len(p)
        rest_p, rest_u = -prior * as_p / len(p), as_u / len(u)
        if harmless < 0:  # the risk of harmless texts can't be negative: step back from over-fitting
            toxic_part, rest_p, rest_u = toxic_part * 0, -rest_p, -rest_u
        slope_p, slope_u = toxic_part + rest_p, rest_u
        slope = np.append(slope_p @ p + slope_u @ u + decay * weights, slope_p.sum() + slope_u.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, start = weights - move[:-1].astype(np.float32), start - move[-1]
    return Classifier(chosen, weights.astype(float), float(start))


WORD_LISTS = "confirmed boolean, part int, place array<long>, words array<long>"


def _word_lists(chosen: np.ndarray | None = None):
    """The features of each text, of the chosen ones if given, and its place among others: how many it has, and the first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                rows, hashes = evidence(texts)
                ends = np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
                places = [[end - start, *hashes[start:min(end, start + 8)].tolist()] for start, end in zip(ends, ends[1:])]
                if chosen is not None:
                    known = np.isin(hashes, chosen)
                    rows, hashes = rows[known], hashes[known]
                    ends = np.searchsorted(rows, np.arange(len(texts) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
                part = batch.slice(texts.first_row, len(texts))
                yield pa.record_batch([part.column("confirmed"), part.column("part"), pa.array(places, pa.list_(pa.int64())), lists],
                                      ["confirmed", "part", "place", "words"])
    return run


def _find_features(words: np.ndarray):
    """Which of the sorted words each text has, as positions of four bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                rows, hashes = evidence(texts)
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                hit = words[at] == hashes
                ends = np.append(0, np.cumsum(np.bincount(rows[hit], minlength=len(texts)))).astype(np.int32) * 4
                found = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(at[hit].astype(np.int32).tobytes())])
                yield pa.record_batch([batch.column("key").slice(texts.first_row, len(texts)), found], ["key", "found"])
    return run


def _add_up(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)  # the last counts texts
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("found").to_pylist()), np.int32), minlength=size + 1)
            total[size] += len(batch)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["at", "n"])
    return run


def count_features(texts: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """How many different texts have each of the sorted words, and how many there are."""
    total = np.zeros(len(words) + 1, np.int64)
    if len(words):
        found = (texts.where("text is not null").select(F.xxhash64("text").alias("key"), "text").mapInArrow(_find_features(words), "key long, found binary")
                 .dropDuplicates(["key"]).select("found").mapInArrow(_add_up(len(words)), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow())
        total[found["at"].to_numpy()] = found["n"].to_numpy()
    return total[:-1], int(total[-1])


def _place() -> Column:
    """Where a text lies among all, from 0 to 1, by its hash."""
    return F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)


def confirmed_texts(docs: DataFrame, toxic: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts of the documents whose key is in ``toxic``, as many as training takes at most.

    They are chosen by keys and hashes alone: only a few keys are sent to where the
    texts are, which never cross the network, however many labels there are."""
    docs = docs.select(key, F.col(text).alias("text")).where("text is not null")
    found = docs.join(toxic.select(key), key, "left_semi").count()
    docs = docs.where(_place() < MAX_CONFIRMED / max(found, 1))
    keys = (docs.select(key, F.xxhash64("text").alias("_hash")).join(toxic.select(key), key, "left_semi")
            .groupBy("_hash").agg(F.min(key).alias(key)).select(key))
    return docs.join(F.broadcast(keys), key, "left_semi").select(F.col("text").alias(text))


def train(confirmed: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text") -> list[Classifier]:
    """Classifiers from confirmed toxic texts and unlabelled ones, of which a share ``prior`` is toxic.

    Every classifier sees the confirmed texts and unlabelled texts of its own; repeated
    texts count once, null texts not at all. Without any confirmed text all scores are the prior.
    """
    prior = min(max(prior, 1e-3), 0.5)

    def chosen(frame: DataFrame, most: int, label: bool) -> DataFrame:
        frame = frame.select(F.col(text).alias("text")).where("text is not null")
        return frame.where(_place() < most / max(frame.count(), 1)).distinct().select("text", F.lit(label).alias("confirmed"))

    every = F.explode(F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1)))
    toxic = chosen(confirmed, MAX_CONFIRMED, True).withColumn("part", F.lit(-1))
    texts = (toxic.union(chosen(unlabelled, MAX_UNLABELLED * CLASSIFIERS, False).withColumn("part", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(CLASSIFIERS)).cast("int"))))
    known = toxic.mapInArrow(_word_lists(), WORD_LISTS).select("words").toArrow()["words"].combine_chunks()
    candidates, positive = np.unique(known.flatten().to_numpy().view(np.uint64), return_counts=True)
    candidates, positive = candidates[positive >= 3], positive[positive >= 3]
    rest, n_rest = count_features(unlabelled.select(F.col(text).alias("text")), candidates)
    features = choose_features(candidates, positive, len(known), rest, n_rest)

    words = texts.mapInArrow(_word_lists(features), WORD_LISTS)
    parts = words.where("part >= 0").union(words.where("part < 0").withColumn("part", every))

    def fit_part(rows: pd.DataFrame) -> pd.DataFrame:
        # The order in which rows arrive must not matter.
        lists = [np.asarray(w, np.int64).view(np.uint64) for w in rows["words"]]
        order = sorted(range(len(lists)), key=lambda i: rows["place"].iat[i].tolist())
        model = fit([lists[i] for i in order if rows["confirmed"].iat[i]], [lists[i] for i in order if not rows["confirmed"].iat[i]], prior, features)
        return pd.DataFrame({"words": [model.words.view(np.int64).tolist()], "weights": [model.weights.tolist()], "start": [model.start]})

    fitted = parts.groupBy("part").applyInPandas(fit_part, "words array<long>, weights array<double>, start double").collect()
    return [Classifier(np.array(r.words, np.int64).view(np.uint64), np.array(r.weights), r.start) for r in fitted] or [fit([], [], prior, features)]


def score_toxicity(docs: DataFrame, classifiers: list[Classifier], text: str = "text") -> DataFrame:
    """The documents with ``score``, from 0 to 1, by all words of the text; it replaces
    an input column of that name. Texts without words, or null, have the score of no evidence."""
    docs = docs.drop("score")
    text_at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for texts in text_slices(batch.column(text_at)):
                rows, hashes = evidence(texts)
                scores.append(_sigmoid(np.mean([c.log_odds(rows, hashes, len(texts)) for c in classifiers], axis=0)))
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
