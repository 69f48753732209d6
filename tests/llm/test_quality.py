"""Quality measures and verdicts against plain Python."""

import random
import re
from collections import Counter

from shelfwise.llm import quality

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def made_up_texts():
    # Invented texts with loops, repeated lines, symbols and odd white space.
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "a b c d e", "a b c d e a b c d e", "a a a a a a", " x y 日本 \x1f z "]
    for _ in range(80):
        words = rng.choices(["a", "bé", "c#", "dd", "&", "eee", "|"], k=rng.randint(0, 60))
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\r\n", " \x0b"]) for w in words))
        texts.append(" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) + "\n" * rng.randint(0, 2))
    return texts


def test_measures_and_verdicts(spark):
    rows = [(i, t, "old") for i, t in enumerate(made_up_texts())]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = quality.judge_quality(frame, measures=NAMES).collect()
    assert {r.doc_id: tuple(r[n] for n in NAMES) for r in got} == {i: measures(t) for i, t, _ in rows}
    short = quality.judge_quality(frame).select("doc_id", "kept").collect()
    assert {tuple(r) for r in short} == {(r.doc_id, r.kept) for r in got}
    assert {r.kept for r in got} == {True, False}
    for r in got:
        assert not (r.kept and (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words))


def test_order_puts_more_rejections_first_and_empty_tables_work(spark):
    frame = spark.createDataFrame([(f"{i} word",) for i in range(50)], "text string")
    never, always = quality.Rule("never", lambda m: m["n_words"] < 0), quality.Rule("always", lambda m: m["n_words"] > 0)
    assert quality.order_rules(frame, [never, always]) == [always, never]
    assert quality.judge_quality(frame.limit(0)).count() == 0
