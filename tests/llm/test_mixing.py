"""Mixing against a plain water-filling over the tree."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.mixing import mix_sources, share_budget

LEVELS = ("domain", "lang", "source")


def fill(children, budget):
    """Shares of (capacity, weight) by repeated rounds, in which full nodes drop out."""
    shares = dict.fromkeys(children, 0.0)
    open_nodes = {c for c in children if children[c][1] > 0}
    while open_nodes:
        level = (budget - sum(children[c][0] for c in children if c not in open_nodes and children[c][1] > 0)) / sum(children[c][1] for c in open_nodes)
        full = {c for c in open_nodes if children[c][0] <= level * children[c][1]}
        if not full:
            return {c: level * children[c][1] if c in open_nodes else shares[c] for c in children}
        for c in full:
            shares[c] = float(children[c][0])
        open_nodes -= full
    return shares


def tree_shares(leaves, weights, budget, path=()):
    if len(path) == len(LEVELS):
        return {path: budget}
    children = defaultdict(int)
    for leaf, capacity in leaves.items():
        if leaf[:len(path)] == path:
            children[leaf[:len(path) + 1]] += capacity
    result = {}
    for child, share in fill({c: (n, weights.get("/".join(x or "" for x in c), 1.0)) for c, n in children.items()}, budget).items():
        result |= tree_shares(leaves, weights, share, child)
    return result


@pytest.mark.parametrize("budget", [900.0, 2500.0, 10**6])
def test_shares_equal_rounds_of_filling(spark, budget):
    rng = random.Random(4)
    leaves = {(d, l, s): rng.randint(0, 300) for d in ("web", "books") for l in ("en", None, "de") for s in ("a", "b", "c")}
    weights = {"web": 3.0, "web/en": 2.0, "books/de": 0.5, "web/en/a": 4.0}
    frame = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, source string, capacity long")
    got = {tuple(r)[:3]: r.share for r in share_budget(frame, LEVELS, F.lit(budget), weights).collect()}
    assert got == pytest.approx(tree_shares(leaves, weights, budget))


def test_each_source_takes_the_longest_beginning_of_its_share(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(1, 9)), "web", rng.choice(["en", "en", "en", "de"]), "s", 0) for i in range(400)]
    rows += [(1000, None, "web", "en", "s", 0), (None, "no id", "web", None, None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, epochs int")
    held = defaultdict(int)
    for _, text, _, lang, *_ in rows:
        held[lang] += len((text or "").split())
    got = mix_sources(frame, LEVELS, {"web/de": 2.0}, budget_share=0.9, max_epochs=3)
    taken = defaultdict(int)
    for r in got.collect():
        taken[r.lang] += r.n_words * r.epochs
    shares = tree_shares({("web", k, "s" if k else None): 3 * v for k, v in held.items()}, {"web/de": 2.0}, 0.9 * sum(held.values()))
    for (_, lang, _), share in shares.items():
        assert share - 9 < taken[lang] <= share + 1e-6, lang
    again = mix_sources(frame.repartition(7), LEVELS, {"web/de": 2.0}, budget_share=0.9, max_epochs=3)
    assert sorted(map(str, got.collect())) == sorted(map(str, again.collect()))
    assert mix_sources(frame, LEVELS, {}, max_epochs=1).count() == len(rows)
    assert mix_sources(frame.limit(0), LEVELS, {}).count() == 0
    named = frame.withColumns({c: F.lit("x") for c in ("stop", "whole", "held", "share", "place", "part", "rest")})
    assert mix_sources(named, LEVELS, {}, max_epochs=1).where("stop = 'x' and whole = 'x'").count() == len(rows)
