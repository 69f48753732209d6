"""Stages from collected documents to training sequences."""

from corpus_pipeline import keep_one_of_near_copies


def test_one_of_near_copies_stays_if_ids_repeat_or_are_missing(spark):
    # Invented texts.
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, b), (None, b + " end"), (4, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text.split()[0] for r in keep_one_of_near_copies(spark, docs, "").collect()]
    assert sorted(kept) == ["a0", "b0", "c0"]
