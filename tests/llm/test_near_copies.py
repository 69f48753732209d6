"""Near copies against a plain comparison of all pairs."""

import random

import pytest

from shelfwise.llm import near_copies as module
from shelfwise.llm.near_copies import choose_bands, near_copies


def brute_force(rows, threshold=0.8):
    sets = {}
    for doc_id, text in rows:
        words = [w.strip(".,*!").lower() or w for w in (text or "").split()]
        n = min(5, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    group, links = {d: d for d in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (group[d], links[d]) for d in sets}


def made_up_texts():
    # Invented texts: random words, copies, near copies in chains and large groups.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgé", k=rng.randint(1, 4)))
    texts = [[word() for _ in range(rng.randint(0, 80))] for _ in range(60)]
    for base in (0, 1, 2):
        texts[base] = [word() for _ in range(90)]
        for _ in range(40 if base else 5):
            near = list(texts[base])
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = word()
            texts.append(near)
    rows = [(i * 3 + 1, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1000, "One two."), (1001, "one  two"), (1002, ""), (1003, None), (1004, "."), (1005, "***  ***")]
    return rows


@pytest.mark.parametrize("block", [module.BLOCK_NGRAMS, 900])
def test_groups_and_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_NGRAMS", block)
    rows = made_up_texts()
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), recall=0.999999).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == brute_force(rows)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = "a text that stands here several times over"
    frame = spark.createDataFrame([(5, text, 1), (5, text, 1), (None, text + "!", 2), (7, "another", 3)], "doc_id long, text string, bands int")
    got = sorted(((r.doc_id, r.class_id, r.n_links) for r in near_copies(frame).collect()), key=str)
    assert [(a, n) for a, _, n in got] == [(5, 2), (5, 2), (7, 0), (None, 2)]
    assert len({c for a, c, _ in got if a != 7}) == 1
    assert near_copies(frame.limit(0)).count() == 0


def test_bands_reach_the_target_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = choose_bands(threshold, 0.99)
        assert 1 - (1 - threshold ** rows) ** bands >= 0.99 and bands * rows <= 256
