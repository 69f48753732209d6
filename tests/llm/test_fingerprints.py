"""Fingerprints: equal for equal texts, alike after edits, and exact edit distances."""

import random

import pyarrow as pa

from shelfwise.llm import fingerprints as module
from shelfwise.llm.words import text_slices


def made_up_text(rng, words):
    return " ".join("".join(rng.choices("abcdefghé", k=rng.randint(2, 8))) for _ in range(words))


def of(texts):
    return [f for part in text_slices(pa.array(texts), 5000) for f in module.fingerprints(part)]


def test_equal_texts_agree_wherever_they_stand_and_edits_stay_near():
    rng = random.Random(1)
    texts = [made_up_text(rng, n) for n in (1, 3, 30, 300, 300, 3000)] + ["", None, "ab " * 500, "a" * 3000]
    shuffled = rng.sample(range(len(texts)), len(texts))
    assert of(texts) == [f for _, f in sorted(zip(shuffled, of([texts[i] for i in shuffled])))]
    for text in (texts[3], texts[5]):
        half = text[:len(text) // 2] + made_up_text(rng, 3000)[:len(text) // 2]
        moved = "some words before " + text[:100] + text[130:]
        near_half, near_moved, far, same = module.likeness_of(of([text] * 4), of([half, moved, made_up_text(rng, len(text) // 6), text]))
        assert near_half > 0.35 and near_moved > 0.8 and far == 0 and same == 1
    assert all(len(part) <= 64 for f in of(texts) for part in f.split(":")[1:])


def test_edit_distances_equal_the_textbook_table():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            last, row[0] = row[0], i + 1
            for j, y in enumerate(b):
                last, row[j + 1] = row[j + 1], min(row[j] + 1, row[j + 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(2)
    pairs = [("".join(rng.choices("abcd", k=rng.randint(0, 12))), "".join(rng.choices("abcd", k=rng.randint(0, 12)))) for _ in range(300)]
    assert module.edit_distances(*map(list, zip(*pairs))).tolist() == [distance(a, b) for a, b in pairs]


def test_columns_nulls_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "one text", "x"), (None, None, "y")], "doc_id long, text string, fingerprint string")
    made = module.with_fingerprints(frame)
    got = made.withColumn("near", module.likeness("fingerprint", "fingerprint")).collect()
    assert [r.near for r in got] == [1.0, 1.0] and got[1].fingerprint == "3::"
    assert module.with_fingerprints(frame.limit(0)).count() == 0
