"""Encoding, packing and edit-aware counts against the tokenizer itself."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import packing, token_trees
from shelfwise.llm.encoding import Encoder
from shelfwise.llm.words import text_slices


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def made_up_texts(n, seed=1):
    # Invented texts of letters, marks and white space of several kinds.
    rng = random.Random(seed)
    parts = [" ", "a", "é", "\n", " ", "'s", "1", "!", " ", "日", "　", "\x1f", "\x00", "\x7f", "ñ", "word", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.choice([0, 3, 40, 400]))) for _ in range(n)] + [None, " ", "plain words, and more of them"]


def test_encoder_equals_the_tokenizer(path, encode):
    texts = made_up_texts(300)
    own = Encoder(path, capacity=500)
    for part in text_slices(pa.array(texts), 3000):
        ids, borders = own.encode(part)
        for i in range(len(part)):
            assert ids[borders[i]:borders[i + 1]].tolist() == encode(texts[part.first_row + i])


def test_packing_is_a_round_trip_with_full_sequences(spark, path, encode, monkeypatch):
    monkeypatch.setattr(packing, "POOL_TOKENS", 5000)
    rows = list(enumerate(made_up_texts(150)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = packing.pack_documents(frame, path, sizes=(64, 128, 256)).collect()
    docs, sequences, groups = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in got:
        docs[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
        groups[r.step_group].add(r.context_size)
        assert len(r.token_ids) == 4 * r.length
    for doc_id, text in rows:
        pieces = sorted(docs[doc_id])
        assert [i for _, ids, _ in pieces for i in ids] == encode(text) + [1]
        assert all(n == len(encode(text)) + 1 for *_, n in pieces)
    short = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        short += at not in (64, 128, 256)
        assert at <= 256
    assert short <= 3 and all(len(sizes) == 1 for sizes in groups.values())


def test_groups_weigh_alike():
    costs = np.random.default_rng(0).exponential(size=320)
    total = np.bincount(packing.balanced_groups(costs, 16), weights=costs)
    assert len(total) == 20 and total.max() < 1.35 * total.min()


def test_counts_after_edits_equal_encoding_the_new_text(spark, path, encode):
    rng = random.Random(5)
    rows, expected = [], {}
    for doc_id, text in enumerate(made_up_texts(200, 2)):
        cuts = sorted(rng.sample(range(len(text or "") + 1), 2 * rng.randint(0, min(3, len(text or "") // 2))))
        edits = [(a, b - a, rng.choice([None, "", " ", "\n x", "new words here"])) for a, b in zip(cuts[::2], cuts[1::2])]
        new, at = "", 0
        for start, length, replacement in edits:
            new += (text or "")[at:start] + (replacement or "")
            at = start + length
        expected[doc_id] = text if not edits else new + text[at:]
        rows.append((doc_id, text, edits or None))
    frame = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,length:int,replacement:string>>")
    counted = token_trees.count_tokens(frame, path)
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {d: len(encode(t)) for d, t, _ in rows}
    for r in token_trees.apply_edits(counted, path).collect():
        assert (r.text, r.n_tokens) == (expected[r.doc_id], len(encode(expected[r.doc_id]))), r
        assert sum(r.leaf_sizes) == len(r.text or "") and r.token_tree[1] == r.n_tokens


def test_sums_follow_any_change_of_leaves():
    for size in range(1, 41):
        tree = token_trees.tree_sums(np.ones(size, np.int64))
        for start in range(size):
            for stop in range(start + 1, size + 1):
                token_trees.update_sums(tree, range(start, stop), np.arange(start, stop) % 7)
                assert (tree[1:] == token_trees.tree_sums(tree[size:])[1:]).all(), (size, start, stop)


def test_recounting_in_one_pass(spark, path, encode):
    rows = [*enumerate(made_up_texts(100, 3)), (10**6, "word 17 and 4. " * 20_000)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_edits int, edits string")
    numbers = re.compile("[0-9]+")
    found = token_trees.recount_edited(frame, path, lambda t: [{"start": m.start(), "length": m.end() - m.start(), "replacement": "some"}
                                                              for m in numbers.finditer(t)])
    for r in found.collect():
        old = dict(rows)[r.doc_id] or ""
        new = numbers.sub("some", old)
        assert ((r.text or "") == new) and (r.n_tokens_before, r.n_edits, r.n_tokens) == (len(encode(old)), len(numbers.findall(old)), len(encode(new)))


def test_empty_tables(spark, path):
    frame = spark.createDataFrame([], "doc_id long, text string, n_tokens string")
    assert packing.pack_documents(frame, path).count() == 0
    counted = token_trees.count_tokens(frame, path).withColumn("edits", F.lit(None).cast(token_trees.EDITS))
    assert token_trees.apply_edits(counted, path).count() == 0
