"""Quality rules over whole texts, ordered so that most texts are rejected cheaply.

A rule rejects a text by a measure of its words, lines or characters. All
measures are SQL expressions. Before the main pass each rule is timed on a sample,
and the rules are then tried in order of rejected texts per second; a text that a
rule rejects isn't measured any further. The order changes no verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import written

SAMPLE_ROWS = 2000
"""Texts on which the rules are timed. They only decide the rules' order."""

REPEAT_WORDS = 5


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words in runs of five that the text holds twice or more."""
    def starts(pairs: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(pairs, a)["run"] == F.get(pairs, b)["run"], F.lit(False))
        return F.sort_array(F.transform(F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: same(i, i - 1) | same(i, i + 1)),
                                        lambda i: F.get(pairs, i)["at"]))

    def covered(at: Column) -> Column:
        step = lambda i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(at, i + 1) - F.get(at, i), F.lit(REPEAT_WORDS)))
        return F.aggregate(F.sequence(F.lit(0), F.size(at) - 1), F.lit(0).cast("long"), lambda n, i: n + step(i))

    def of_runs(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(
            bound(bound(pairs, starts), covered))

    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - REPEAT_WORDS),
                           lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(REPEAT_WORDS))))

    return F.when(F.size(words) <= REPEAT_WORDS, F.lit(0).cast("long")).otherwise(bound(bound(words, runs), of_runs))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
    "n_dup_lines": lambda text, words: _repeated_lines(text),
    "n_repeat_words": lambda text, words: _repeated_words(words),
    "n_lines": lambda text, words: F.regexp_count(text, F.lit(r"(?m)^.*\S")).cast("long"),
    "n_letter_words": lambda text, words: F.size(F.filter(words, lambda w: w.rlike(r"\p{L}"))).cast("long"),
}
"""Measures of a text and its words, which are runs of anything but ASCII white space."""


@dataclass(frozen=True)
class Rule:
    """Rejects a text if ``rejects``, given the measures by name, is true."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


RULES = (
    Rule("too_short", lambda m: m["n_words"] < 10),
    Rule("repeats_itself", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"])),
    Rule("few_letters", lambda m: 2 * m["n_letter_words"] < m["n_words"]),
)


def _measures(text: str, given: Sequence[str] = ()) -> dict[str, Column]:
    return {name: F.col(f"_measures.{name}") if name in given else measure(F.col(text), F.col("_words"))
            for name, measure in MEASURES.items()}


def _with_words(docs: DataFrame, text: str) -> DataFrame:
    return (docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
            .withColumn("_words", F.array_remove(F.split("_text", r"\s+"), "")))


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text") -> list[Rule]:
    """The rules by falling number of sampled texts that they reject per second."""
    rows = docs.count()
    if not rows:
        return list(rules)
    sample = _with_words(written(docs.select(text).sample(min(1.0, SAMPLE_ROWS / rows), seed=1), "quality-sample"), text)
    measures = _measures("_text")
    rates = []
    for rule in rules:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(measures))).first()[0]
        rates.append((-rejected / (time.perf_counter() - start), len(rates)))
    return [rules[i] for _, i in sorted(rates)]


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = (), text: str = "text") -> DataFrame:
    """The documents with ``kept``: whether no rule rejects the text.

    ``measures`` names those to return as well, for all texts; only the others are
    left out where an earlier rule has rejected. Columns of the same names are
    replaced. A null text counts as empty, and so is too short.
    """
    others = [c for c in docs.columns if c not in {*measures, "kept"}]
    ordered = order_rules(docs, rules, text)
    frame = _with_words(docs, text)
    if measures:
        chosen = _measures("_text")
        frame = frame.withColumn("_measures", F.struct(*(chosen[name].alias(name) for name in measures)))
    values = _measures("_text", measures)
    verdict = F.lit(True)
    for rule in reversed(ordered):
        verdict = F.when(rule.rejects(values), F.lit(False)).otherwise(verdict)
    return frame.select(*(F.col(f"`{c}`") for c in others), *(F.col(f"_measures.{name}") for name in measures), verdict.alias("kept"))
