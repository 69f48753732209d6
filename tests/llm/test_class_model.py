"""Language-model scores against plain counting, and as probabilities."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import class_model as module
from shelfwise.llm.queries import class_model_scores


@pytest.mark.parametrize("known", [module.KNOWN_WORDS, 3])
def test_base_scores_equal_plain_counts_and_the_model_sums_to_one(spark, monkeypatch, known):
    monkeypatch.setattr(module, "KNOWN_WORDS", known)
    monkeypatch.setattr(module, "FREQUENT_WORDS", 3)
    # Invented texts.
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["The", "a", "é", "cat", "dog.", "runs"], k=rng.randint(0, 9)))) for i in range(60)]
    train, held = rows[:40] + [(500, None)], rows[40:] + [(100, None), (101, "unseen Cat\n"), (None, "no id")]
    frame = lambda r: spark.createDataFrame(r, "doc_id long, text string")
    model = module.train(frame(train))
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    counts = Counter(w for _, t in train for w in tokens(t))
    total = sum(counts.values())
    got = {r.doc_id: r for r in module.score_texts(frame(held + held[:1]), model).collect()}
    assert len(got) == len(held)
    for doc_id, text in held:
        words, r = tokens(text), got[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    # After any unit, all words and one unseen word a class have a probability of one in sum.
    vocabulary = [w for w in counts if w]
    line = module.read_tokens(next(module.text_slices(module.pa.array([" ".join(vocabulary)]))))
    units = model.units.of(line)
    for unit in range(model.units.count):
        row = 10 ** model.steps[unit]
        seen = sum(row[u] * (counts[w] + 1) for u, w in zip(units, vocabulary)) + row[0] * (counts[None] + 1)
        assert 0 < seen < 1


def test_exchange_finds_words_that_behave_alike():
    rng = np.random.default_rng(0)
    pairs = np.zeros((12, 12))
    for i in range(12):
        pairs[i, [j for j in range(12) if j % 3 == (i + 1) % 3]] = rng.integers(20, 40, 4)
    group = module.exchange(pairs, classes=3)
    assert all(len(set(group[k::3])) == 1 for k in range(3)) and len(set(group)) == 3


def test_each_word_has_the_class_of_its_own_neighbours(spark, monkeypatch):
    """Also if few words are at hand, where the others are joined with the table."""
    monkeypatch.setattr(module, "FREQUENT_WORDS", 6)
    # Invented words: all end alike, half of them stand between "the" and "is", half between "to" and "it". One of each half is frequent.
    rng = random.Random(5)
    kinds = [[f"{kind}{i}ing" for i in range(20)] for kind in "nv"]
    phrase = lambda: rng.choice([f"the {rng.choice(kinds[0] + kinds[0][:1] * 10)} is", f"to {rng.choice(kinds[1] + kinds[1][:1] * 10)} it"])
    rows = [(i, " ".join(phrase() for _ in range(30))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = spark.createDataFrame([(1, "to n1ing n2ing never v3ing it"), (1, "to n1ing n2ing never v3ing it"), (2, "the v1ing")] + rows[5:9], "doc_id long, text string")
    scores = []
    for known in (module.KNOWN_WORDS, 3):
        monkeypatch.setattr(module, "KNOWN_WORDS", known)
        model = module.train(docs)
        if not scores:
            of = [set(model.units.of(module.read_tokens(next(module.text_slices(module.pa.array([" ".join(words)])))))) for words in kinds]
            assert len(of[0]) == len(of[1]) == 1 and of[0] != of[1]
        scores.append({(r.doc_id, r.n_tokens): (r.n_known, r.score) for r in module.score_texts(held, model).collect()})
    assert scores[0].keys() == scores[1].keys() and len(scores[0]) == 6
    for key, (n_known, score) in scores[0].items():
        assert scores[1][key][0] == n_known and math.isclose(scores[1][key][1], score)


def test_held_out_texts_are_more_probable_than_by_single_words(spark, data_dir):
    held = class_model_scores(spark, os.path.join(data_dir, "sf0.01")).where("held_out")
    row = held.selectExpr("sum(score) / sum(n_tokens) score", "sum(base_score) / sum(n_tokens) base").first()
    assert row.score > row.base + 0.1


def test_empty_training_texts(spark):
    frame = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = module.score_texts(frame, module.train(frame.limit(0))).first()
    assert row.n_tokens == 3 and row.n_known == 0 and row.base_score == 0 and row.score < 0
