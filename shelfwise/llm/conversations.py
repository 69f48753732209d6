"""Repair the order of speakers in conversations with as few edits as possible.

A sound conversation is empty, or it is user and assistant in turn, ending with the
assistant, perhaps after one line of the system. Lines are edited at a cost:

    K  keep a line                                   0
    R  give it to the user or the assistant          2
    D  delete it (blank lines and repeats must go)   3
    I  insert an empty line of user or assistant     2

and a truncated line that stays costs 1 more. What a line does to the cheapest way on
is a min-plus matrix over four states: nothing yet, system, user or assistant spoke last.
Lines with equal symbols (speaker and fault) form runs, and a run of any length is one
product of cached binary powers of its matrix. From the costs that lie ahead of each line
follow its edits; of equally cheap ways the alphabetically first is taken.

Lines are put in order over all tasks at once, so a long conversation is spread over many.
Where tasks meet within one, a matrix per task tells the costs ahead, and then the state reached.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.exact_copies import WHITE_SPACE
from shelfwise.llm.tables import written
from shelfwise.workspace import ensure_checkpoint_dir

RE_ROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 40

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {"u": "user", "a": "assistant"}
MUST_GO = "x"

Costs = tuple[int, ...]


def _wanted(state: int) -> str:
    """Initial of the speaker, other than the system, who may come next."""
    return "a" if state == USER else "u"


def _after_insert(state: int) -> int:
    return FOLLOWS[_wanted(state)][state]


AT_END: Costs = (0, 2 * INSERT, INSERT, 0)
"""What completing a conversation costs after its last line."""


def _edits(symbol: str, state: int) -> dict[str, tuple[int, int]]:
    """Cost and next state of each edit that a line allows in a state, without inserted lines."""
    found = {"D": (DELETE, state)}
    if symbol != MUST_GO:
        extra = TRUNCATED if symbol.endswith("t") else 0
        if state in FOLLOWS.get(symbol[0], {}):
            found["K"] = (extra, FOLLOWS[symbol[0]][state])
        found["R"] = (RE_ROLE + extra, _after_insert(state))
    return found


def _multiply(left: tuple[Costs, ...], right: tuple[Costs, ...]) -> tuple[Costs, ...]:
    return tuple(tuple(min(row[k] + right[k][j] for k in STATES) for j in STATES) for row in left)


def _ahead(matrix: tuple[Costs, ...], costs: Costs) -> Costs:
    return tuple(min(row[k] + costs[k] for k in STATES) for row in matrix)


def _inserts() -> tuple[Costs, ...]:
    once = tuple(tuple(0 if i == j else INSERT if j == _after_insert(i) else NEVER for j in STATES) for i in STATES)
    return _multiply(_multiply(once, once), once)


@cache
def power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Cheapest costs from state to state over 2**exponent lines of a symbol, with lines inserted before any of them."""
    if exponent:
        half = power(symbol, exponent - 1)
        return _multiply(half, half)
    line = [[NEVER] * 4 for _ in STATES]
    for state in STATES:
        for cost, reached in _edits(symbol, state).values():
            line[state][reached] = min(cost, line[state][reached])
    return _multiply(_inserts(), tuple(map(tuple, line)))


@lru_cache(1 << 16)
def costs_before(symbol: str, count: int, costs: Costs) -> Costs:
    """Costs ahead of a run of ``count`` lines, from those after it. Only their differences count, so the least is 0."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            costs = _ahead(power(symbol, exponent), costs)
    return tuple(c - min(costs) for c in costs)


@lru_cache(1 << 16)
def choose(symbol: str, state: int, after: Costs) -> tuple[str, str, int]:
    """Speakers to insert before a line, the line's edit and the state after it, given the costs that lie after it."""
    before = _ahead(power(symbol, 0), after)
    inserted = ""
    while True:
        ways = {edit: cost + after[reached] for edit, (cost, reached) in _edits(symbol, state).items()}
        ways["I"] = INSERT + before[_after_insert(state)]
        edit = min(e for e, cost in ways.items() if cost == before[state])
        if edit != "I":
            return inserted, edit, _edits(symbol, state)[edit][1]
        inserted += _wanted(state)
        state = _after_insert(state)


def unroll(lines: list[tuple[str, int]], state: int = START, end: Costs = AT_END) -> Iterator[tuple[str, str, int]]:
    """What ``choose`` gives for each line (symbol, number of copies) of a conversation or of a part of one."""
    runs = [list(run) for _, run in groupby(lines, lambda line: line[0])]
    after = [end]
    for run in reversed(runs):
        after.append(costs_before(run[0][0], sum(n for _, n in run), after[-1]))
    for number, run in enumerate(runs):
        within = [after[len(runs) - number - 1]]
        for symbol, count in run[:0:-1]:
            within.append(costs_before(symbol, count, within[-1]))
        for symbol, _ in run:
            inserted, edit, state = choose(symbol, state, within.pop())
            yield inserted, edit, state


def _ordered_lines(turns: DataFrame) -> DataFrame:
    """Lines without texts, each with its fault and symbol, sorted over all tasks. Equal lines are one, with its copies in another."""
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    keys = ("conv_id", "turn", "role", "digest")
    groups = turns.groupBy(*keys, (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated")).agg(
        F.count("*").alias("copies"))
    # A text of one speaker at several turns: all but the first are repeats.
    first = (groups.groupBy("conv_id", "role", "digest").agg(F.min(F.struct(F.isnotnull("turn").alias("dated"), "turn")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"), "first"))
    told = groups.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest")), "left")
    repeat = F.isnotnull("first") & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    fault = F.when(F.col("blank"), "blank").when(repeat, "duplicate")
    line = "array<struct<again:int,copies:bigint,fault:string>>"
    whole = F.array(F.struct(F.lit(0), "copies", fault)).cast(line)
    parted = F.array(F.struct(F.lit(0), F.lit(1), F.when(F.col("truncated"), "truncated")),
                     F.struct(F.lit(1), F.col("copies") - 1, F.lit("duplicate"))).cast(line)
    lines = told.select(*keys, F.inline(F.when(F.isnotnull(fault), whole).otherwise(parted))).where("copies > 0")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .when(F.col("fault") == "truncated", F.concat(initial, F.lit("t"))).otherwise(initial))
    order = (*keys, "again")
    return lines.withColumn("symbol", symbol).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())


def _parts(table: pa.Table) -> Iterator[tuple[int, int]]:
    """Where the lines of each conversation begin and end."""
    ids = table["conv_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]).tolist()
    return zip(starts, [*starts[1:], len(ids)])


def _read(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, list[tuple[str, int]]] | None:
    """The lines of a task, which have no texts, and each one's symbol and copies."""
    batches = [b for b in batches if len(b)]
    if batches:
        table = pa.Table.from_batches(batches)
        return table, list(zip(table["symbol"].to_pylist(), table["copies"].to_pylist()))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matrix of each conversation's lines in a task."""
    if read := _read(batches):
        table, lines = read
        for start, end in _parts(table):
            columns = [[0 if i == j else NEVER for i in STATES] for j in STATES]
            for symbol, run in groupby(reversed(lines[start:end]), lambda line: line[0]):
                count = sum(n for _, n in run)
                for exponent in range(count.bit_length()):
                    if count >> exponent & 1:
                        columns = [_ahead(power(symbol, exponent), c) for c in columns]
            rows = [min(c[i], NEVER) for i in STATES for c in columns]
            yield pa.record_batch([table["conv_id"].slice(start, 1).combine_chunks(), table["part"].slice(start, 1).combine_chunks(), pa.array([rows])],
                                  ["conv_id", "part", "told"])


def _exits(ends: dict):
    """Task that tells in which state each conversation's lines end, for each state that they may begin in."""
    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if read := _read(batches):
            table, lines = read
            for start, end in _parts(table):
                key = table["conv_id"][start].as_py(), table["part"][start].as_py()
                reached = []
                for state in STATES:
                    for _, _, state in unroll(lines[start:end], state, ends[key]):
                        pass
                    reached.append(state)
                yield pa.record_batch([table["conv_id"].slice(start, 1).combine_chunks(), table["part"].slice(start, 1).combine_chunks(),
                                       pa.array([reached], pa.list_(pa.int64()))], ["conv_id", "part", "told"])
    return exits


def _borders(lines: DataFrame, id_type: str) -> tuple[dict, dict, set]:
    """For conversations that lie in several tasks: by id and task, the costs after the task's lines, the state before them, and which go on in a later task.

    A task shares at most two conversations with others, so these are no more than twice the tasks."""
    shared = lines.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("_conv")
    lines = lines.join(F.broadcast(shared), F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi")
    schema = f"conv_id {id_type}, part int, told array<bigint>"
    matrices = {(r.conv_id, r.part): r.told for r in lines.mapInArrow(_matrices, schema).collect()}
    backwards = sorted(matrices, key=lambda key: -key[1])
    ends, costs, continued = {}, {}, set()
    for key in backwards:
        if key[0] in costs:
            continued.add(key)
        ends[key] = costs.get(key[0], AT_END)
        ahead = _ahead(tuple(tuple(matrices[key][4 * i:4 * i + 4]) for i in STATES), ends[key])
        costs[key[0]] = tuple(c - min(ahead) for c in ahead)
    states, state = {}, {}
    if ends:
        exits = {(r.conv_id, r.part): r.told for r in lines.mapInArrow(_exits(ends), schema).collect()}
        for key in reversed(backwards):
            states[key] = state.get(key[0], START)
            state[key[0]] = exits[key][states[key]]
    return ends, states, continued


def _repaired(ends: dict, states: dict, continued: set):
    """Task that edits its lines: inserted ones come as rows of their own."""
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (read := _read(batches)):
            return
        table, lines = read
        source, edits, speakers = [], [], []

        def insert(row, initials):
            source.extend([row] * len(initials))
            edits.extend("I" * len(initials))
            speakers.extend(ROLES[i] for i in initials)

        for start, end in _parts(table):
            key = table["conv_id"][start].as_py(), table["part"][start].as_py()
            state = states.get(key, START)
            for row, (inserted, edit, reached) in enumerate(unroll(lines[start:end], state, ends.get(key, AT_END)), start):
                for _ in inserted:
                    state = _after_insert(state)
                insert(row, inserted)
                source.append(row)
                edits.append(edit)
                speakers.append(ROLES[_wanted(state)] if edit == "R" else None)
                state = reached
            while key not in continued and AT_END[state]:
                insert(end - 1, _wanted(state))
                state = _after_insert(state)
        rows = pa.array(source)
        own = pa.array(source, mask=np.array(edits) == "I")
        numbers = (table["part"][0].as_py() << 33) + np.arange(len(source))
        kept = [table[c].take(own).combine_chunks() for c in ("turn", "role", "digest", "fault")]
        copies = np.where(np.array(edits) == "I", 1, table["copies"].take(rows).to_numpy())
        whole = pa.record_batch([table["conv_id"].take(rows).combine_chunks(), pa.array(numbers), *kept, pa.array(copies), pa.array(edits), pa.array(speakers, pa.string())],
                                ["conv_id", "place", "turn", "role", "digest", "fault", "copies", "edit", "new_role"])
        for first in range(0, len(whole), 10_000):
            yield whole.slice(first, 10_000)
    return repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make conversations (``conv_id``, ``turn``, ``role``, ``text``) sound, a row for each line and inserted line.

    Returns: conv_id, place (orders the lines of all conversations), turn, role and text as they were, fault (blank, duplicate:
    its speaker said the same before, truncated: ends without one of ``.!?``), copies, edit (K, R, D or I) and new_role
    (None if the line goes). Repeats of a line at its own turn are one row, with their number in ``copies``.

    Lines follow their turns, missing ones first; equal turns follow the role and then a digest of the text. A missing role or text
    counts as one space, a missing id as an id of its own. Empty tables give no rows; further columns are ignored.
    """
    types = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    turns = turns.withColumn("digest", F.unhex(F.sha2("text", 256)))
    # The passes below must see the same lines in the same tasks.
    ensure_checkpoint_dir(turns.sparkSession)
    lines = _ordered_lines(turns).checkpoint()
    edited = written(lines.mapInArrow(_repaired(*_borders(lines, types["conv_id"])), f"conv_id {types['conv_id']}, place bigint, turn {types['turn']}, "
                                      "role string, digest binary, fault string, copies bigint, edit string, new_role string"), "edited-lines")
    # Missing values inside a key are equal, so one shuffle of the texts serves both the grouping and the join.
    line = F.struct("conv_id", "turn", "role", "digest").alias("line")
    texts = turns.groupBy(line).agg(F.first("text").alias("text"))
    with_texts = edited.where("edit != 'I'").withColumn("line", line).join(texts, "line").drop("line").unionByName(edited.where("edit = 'I'").withColumn("text", F.lit("")), allowMissingColumns=True)
    new_role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
    return with_texts.select("conv_id", "place", "turn", "role", "text", "fault", "copies", "edit", new_role.alias("new_role"))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a task, whose lines come in order; a text is hashed as it passes."""
    names = ("conv_id", "turn", "role", "text", "fault", "copies", "edit", "new_role")
    current = None
    done = []

    def close():
        gaps = 0 if current["low"] is None else current["last"] - current["low"] + 1 - current["distinct"]
        done.append({"conv_id": current["conv_id"], "gaps": gaps, **current["faults"], "illegal": current["illegal"], "cost": current["cost"],
                     "audit": "".join(current["audit"]), "repaired_sha256": current["hash"].hexdigest()})

    def flush():
        return pa.RecordBatch.from_pylist(done, schema)

    schema = None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                                      ("audit", pa.string()), ("repaired_sha256", pa.string())])
        for conv_id, turn, role, text, fault, copies, edit, new_role in zip(*(batch.column(n).to_pylist() for n in names)):
            if current is None or current["conv_id"] != conv_id:
                if current:
                    close()
                current = {"conv_id": conv_id, "low": None, "last": None, "distinct": 0, "faults": dict.fromkeys(("blank", "duplicate", "truncated"), 0),
                           "illegal": 0, "cost": 0, "audit": [], "hash": hashlib.sha256(), "initial": None, "lines": 0}
            if edit != "I":
                if turn is not None and turn != current["last"]:
                    current["distinct"] += 1
                    current["low"] = turn if current["low"] is None else current["low"]
                    current["last"] = turn
                if fault:
                    current["faults"][fault] += copies
                initial = role[:1]
                current["illegal"] += copies - 1 + (current["initial"] is not None and current["initial"] + initial not in ("su", "ua", "au"))
                current["initial"] = initial
            stays = edit != "D"
            current["cost"] += copies * {"K": 0, "R": RE_ROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if stays and fault == "truncated" else 0)
            current["audit"].append(edit * copies)
            if stays:
                current["hash"].update(("\n" * bool(current["lines"]) + f"{new_role}:{text}").encode())
                current["lines"] += 1
        if done:
            yield flush()
            done = []
    if current:
        close()
        yield flush()


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: its faults before, and cost, edits and digest of the repair.

    gaps counts turns missing between the first and the last, illegal the neighbours who may not follow each other.
    A digest needs a conversation's texts one after the other, so they pass through one task, which keeps none of them."""
    schema = (f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
              "illegal bigint, cost bigint, audit string, repaired_sha256 string")
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_report, schema)
