"""Removal of repeated passages against a plain search over all windows."""

import random
import re

from shelfwise.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, n_words string, lang string"


def brute_force(rows, window):
    seen, result = {}, {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if seen.setdefault(key, (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + window))
        result[doc_id] = (len(words), [w for i, w in enumerate(words) if i not in gone])
    return result


def test_removes_exactly_the_words_of_repeated_windows(spark):
    # Invented texts: random words with shared passages, copies and loops.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 3)))
    passage = [word() for _ in range(30)]
    rows = []
    for i in range(60):
        words = [word() for _ in range(rng.randint(0, 60))]
        if i % 3 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = passage[rng.randint(0, 8):]
        if i % 7 == 0:
            words += ["to", "and", "fro"] * 9
        rows.append((rng.randint(0, 10**6) * 100 + i, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(10**9, rows[5][1]), (10**9 + 1, None), (10**9 + 2, ""), (10**9 + 3, " \n ")]
    expected = brute_force(rows, 8)
    frame = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(5)
    got = remove_repeats(frame, window=8).collect()
    assert len(got) == len(rows)
    for row in got:
        n_words, kept = expected[row.doc_id]
        assert (row.n_words, (row.text or "").split()) == (n_words, kept), row
        assert row.n_removed == n_words - len(kept) and row.lang is None


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(25))
    frame = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (None, text + " more", "", "")], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(frame).collect())
    assert got == [(0, 0), (1, 25), (1, 25)]
    assert remove_repeats(frame.limit(0)).count() == 0
