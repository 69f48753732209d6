"""Exact copies against a plain dictionary of texts, over one and several loads."""

import hashlib
import random
import re

from shelfwise.llm.exact_copies import deduplicate, open_index

SCHEMA = "doc_id long, text string, digest string, keep_id string, row int"


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id))
    return sorted(((d, min(groups[plain(t)])[1], len(groups[plain(t)]), d == min(groups[plain(t)])[1],
                    hashlib.sha256(plain(t).encode()).hexdigest()) for d, t in rows), key=repr)


def frame(spark, rows):
    # The further columns have names that the index uses itself.
    return spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(3)


def verdicts(spark, rows, index):
    return sorted(map(tuple, deduplicate(frame(spark, rows), index).collect()), key=repr)


def test_equals_a_dictionary_of_texts(spark, tmp_path):
    # Invented texts: few letters, so that many are equal but for white space; one in three is the same.
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices("aé \n\t\x0b ", k=rng.randint(0, 5)))) for i in range(300)]
    rows += [(i, "same text" + " " * (i % 4)) for i in range(300, 450)]
    rows += [(450, None), (451, ""), (452, " \r\f"), (453, "word " * 300_000), (454, "word" * 300_000)]
    rng.shuffle(rows)
    assert verdicts(spark, rows, open_index(spark, str(tmp_path / "index"), 4)) == brute_force(rows)


def test_later_loads_keep_only_new_texts(spark, tmp_path):
    path = str(tmp_path / "index")
    index = open_index(spark, path, 4)
    verdicts(spark, [(1, "a b"), (2, "c")], index)
    spark.sql(f"DROP TABLE {index}")  # as in another session: the files stay
    index = open_index(spark, path, 4)
    later = [(3, "a  b"), (4, "d"), (5, "d")]
    for _ in range(2):  # a load that is run again gives the same
        assert [r[:4] for r in verdicts(spark, later, index)] == [(3, 1, 1, False), (4, 4, 2, True), (5, 4, 2, False)]
    assert spark.table(index).count() == 3


def test_repeated_rows_missing_ids_and_empty_tables(spark, tmp_path):
    index = open_index(spark, str(tmp_path / "index"), 4)
    assert verdicts(spark, [], index) == []
    found = verdicts(spark, [(7, "x"), (7, "x"), (None, "x"), (None, "y")], index)
    assert sorted(r[3] for r in found if r[1] == 7) == [False, False, True]
    assert [r[:4] for r in found if r[1] is None] == [(None, None, 1, True)]


def test_the_index_is_not_shuffled(spark, tmp_path, capsys):
    index = open_index(spark, str(tmp_path / "index"), 16)
    verdicts(spark, [(1, "a")], index)
    spark.range(5).selectExpr("cast(id as string) digest").hint("merge").join(spark.table(index), "digest", "left_anti").explain("formatted")
    plan = capsys.readouterr().out
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan and plan.count("Exchange (") == 1
