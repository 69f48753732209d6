"""Repairs of conversations against a search over all edits."""

import hashlib
import heapq
import random
import re

from shelfwise.llm import conversations
from shelfwise.llm.conversations import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, digest string, place int, copies string"


def cheapest(lines):
    """(cost, audit, repaired lines) by a search in order of cost and audit; lines are (role, text, fault)."""
    queue, seen = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, made = heapq.heappop(queue)
        last = made[-1][0][:1] if made else ""
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(lines) and last in ("", "a"):
            return cost, audit, made
        wanted = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 2, audit + "I", at, made + ((wanted, ""),)))
        if at < len(lines):
            role, text, fault = lines[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, made))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, made + ((wanted, text),)))
                if role[:1] == wanted[0] or (role[:1] == "s" and not made):
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, made + ((role, text),)))


def brute_force(rows):
    """Rows must be in order."""
    result = []
    for conv in {r[0] for r in rows}:
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv]
        lines = []
        for i, (_, role, text) in enumerate(own):
            words = re.sub(r"[\x20\x09-\x0D]", "", text)
            lines.append((role, text, "blank" if not words else "duplicate" if (role, text) in [o[1:] for o in own[:i]]
                          else "truncated" if words[-1] not in ".!?" else None))
        cost, audit, made = cheapest(lines)
        turns = [t for t, *_ in own if t is not None]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        counts = [sum(f == fault for *_, f in lines) for fault in ("blank", "duplicate", "truncated")]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()
        result.append((conv, gaps, *counts, illegal, cost, audit, digest))
    return sorted(result, key=repr)


def invented(rng, conv, lines):
    """Made-up turns: short texts, so that speakers repeat themselves, with missing, blank and truncated ones."""
    turn, rows = 0, []
    for _ in range(lines):
        turn += rng.choice([1, 1, 1, 2])
        row = (conv, turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
               rng.choice(["Yes.", "No!", "Why?", "Well", "So it is. ", " \n", "", None, *(f"{rng.random()}." for _ in range(8))]))
        rows += [row] * rng.choice([1, 1, 1, 1, 3])
    return rows


def frame(spark, rows):
    # The further columns have names that the operator uses itself.
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)


def reports(spark, rows):
    return sorted(map(tuple, report_repairs(repair_conversations(frame(spark, rows))).collect()), key=repr)


def test_repairs_are_the_cheapest_and_first_of_all(spark):
    rng = random.Random(11)
    rows = [r for conv in range(150) for r in invented(rng, conv, rng.randint(1, 9))]
    rows += [(150, None, "user", "Hm."), (150, 3, "assistant", "Hm."), (151, None, "system", "Hm."), (None, 1, "user", "Hm.")]
    assert reports(spark, rows) == brute_force(rows)


def test_a_conversation_spread_over_tasks(spark):
    rng = random.Random(12)
    rows = [r for conv, n in ((1, 5), (2, 400), (3, 3), (4, 300)) for r in invented(rng, conv, n)]
    rows += [(5, i, "user", "Again.") for i in range(300)] + [(6, 1, "assistant", "Word " * 200_000)] * 500
    assert reports(spark, rows) == brute_force(rows)


def test_runs_by_powers_equal_single_lines():
    for symbol in ("u", "at", "s", "?", "x"):
        costs = conversations.AT_END
        for count in range(1, 40):
            costs = conversations.costs_before(symbol, 1, costs)
            assert conversations.costs_before(symbol, count, conversations.AT_END) == costs


def test_no_conversations(spark):
    assert reports(spark, []) == []
