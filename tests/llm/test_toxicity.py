"""Held-out accuracy of toxicity scores."""

import os
import random
import re

import numpy as np
import pyarrow as pa

from shelfwise.llm import queries, toxicity
from shelfwise.llm.queries import toxicity_scores
from shelfwise.llm.toxicity import score_toxicity, train


def test_learns_from_confirmed_and_unlabelled_texts_only(spark):
    # Invented texts: "grr" and "bah" stand for toxic words, and a fifth of the unlabelled texts is toxic.
    rng = random.Random(1)
    text = lambda toxic: " ".join(rng.choices(["one", "two", "three", "four", "five"], k=20) + toxic * [rng.choice(["Grr!", "bah,"])])
    confirmed = spark.createDataFrame([(text(True),) for _ in range(150)], "text string")
    unlabelled = spark.createDataFrame([(text(rng.random() < 0.2),) for _ in range(1500)] + [(None,)], "text string")
    models = train(confirmed, unlabelled, 0.2)
    rows = [(i, text(i % 2 == 1)) for i in range(100)] + [(100, None), (102, "")]
    got = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), models).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in got)
    assert train(confirmed.limit(0), unlabelled.limit(0), 0.2)
    assert score_toxicity(confirmed.limit(0), models).count() == 0


def test_features_are_chosen_by_all_unlabelled_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FEATURES", 4)
    rng = random.Random(2)
    # Invented texts; word i is in half of the confirmed texts and in i of a hundred unlabelled ones.
    words = ["".join(chr(97 + int(d)) for d in f"{i:02}") for i in range(20)]
    confirmed = spark.createDataFrame([(" ".join(w for w in words if rng.random() < 0.5),) for _ in range(300)], "text string")
    rows = [(" ".join([w for i, w in enumerate(words) if rng.random() < i / 100] + [f"x{'y' * (j % 50)} {'z' * (j // 50)}"]),) for j in range(2000)]
    unlabelled = spark.createDataFrame(rows + rows[:500], "text string")
    chosen = []
    for most in (2000, 20):
        monkeypatch.setattr(toxicity, "MAX_UNLABELLED", most)
        chosen += [tuple(model.words) for model in train(confirmed, unlabelled, 0.1)]
    assert len(set(chosen)) == 1 and len(chosen[0]) == 4


def test_lists_for_training_hold_chosen_features_only():
    batch = pa.record_batch({"text": ["one two three", None, "two four"], "confirmed": [True, False, False], "part": pa.array([-1, 0, 1], pa.int32())})
    every, = toxicity._word_lists()([batch])
    shared = np.intersect1d(*(every["words"][i].values.to_numpy() for i in (0, 2))).view(np.uint64)
    few, = toxicity._word_lists(shared)([batch])
    assert len(shared) == 1 and few["words"].to_pylist() == [[int(shared[0])], [], [int(shared[0])]]
    assert few["place"].equals(every["place"]) and [p[0] for p in few["place"].to_pylist()] == [3, 0, 2]


def test_texts_stay_where_they_are_however_many_labels_there_are(spark, tmp_path, monkeypatch, capsys):
    # Invented texts; ids and texts repeat.
    rows = [(i % 350, None if i % 50 == 9 else f"text {i % 200}") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 2)) for i in range(350)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    seen = []

    def train(confirmed, unlabelled, prior):
        confirmed.explain("formatted")
        seen.append((capsys.readouterr().out, {r.text for r in confirmed.collect()}))
        return [toxicity.fit([], [], prior, np.zeros(0, np.uint64))]

    monkeypatch.setattr(queries, "train", train)
    monkeypatch.setattr(toxicity, "MAX_CONFIRMED", 40, raising=False)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        toxicity_scores(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    (plan, texts), = seen
    moved = re.findall(r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", plan)
    assert moved and not any("text#" in columns for columns in moved)
    docs = spark.read.parquet(str(tmp_path / "documents.parquet")).where("crc32(cast(doc_id as string)) % 3 != 1 and doc_id % 2 = 1 and text is not null")
    share = 40 / docs.count()
    assert texts == {r.text for r in docs.where(f"pmod(xxhash64(text), 1 << 30) / (1 << 30) < {share!r}D").collect()} and texts


def test_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    held = toxicity_scores(spark, root).where("held_out").join(labels, "doc_id")
    row = held.selectExpr("count_if(toxic = 1 and predicted = 1) hit", "count_if(toxic = 1) toxic",
                          "count_if(toxic = 0 and predicted = 1) wrong", "count_if(toxic = 0) harmless").first()
    assert row.hit > 0.8 * row.toxic and row.wrong < 0.01 * row.harmless
