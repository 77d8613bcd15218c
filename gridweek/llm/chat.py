"""Repairs the order of roles in conversations and renders them for training.

A legal conversation may begin with a system turn; then user and assistant
take turns, and the assistant has the last word. The repair that costs least is
found by dynamic programming over that automaton: a turn may be merged with
one of the same role before it, given another role, or have an empty turn put
before it.

Turns are worked on in bounded runs. A run's best costs from each state to each
other form a small matrix, and matrices of following runs combine, so that a
conversation of any length never has to fit into one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.llm.staging import staged

ROLES = ("system", "user", "assistant")
#: States: nothing said yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
MERGE, INSERT, RELABEL = 1, 3, 4
#: Turns in a run, at most.
RUN = 512
#: Characters of a text by which turns alike in all else are dealt out.
DEALT_CHARS = 256
TURN_MARK, END_MARK = "<|{role}|>\n", "<|end|>\n"
#: Beginnings of such marks inside a text.
MARKS = re.compile(rf"<\|(?=(?:{'|'.join(ROLES)}|end)\|>)")

#: (state before, state after) -> (roles of empty turns inserted, merged); what is missing is not allowed.
STEPS = {
    (START, SYSTEM): ((), False),
    (START, USER): ((), False),
    (START, ASSISTANT): ((USER,), False),
    (SYSTEM, SYSTEM): ((), True),
    (SYSTEM, USER): ((), False),
    (SYSTEM, ASSISTANT): ((USER,), False),
    (USER, USER): ((), True),
    (USER, ASSISTANT): ((), False),
    (ASSISTANT, USER): ((), False),
    (ASSISTANT, ASSISTANT): ((), True),
}
#: Cost of ending in a state: the empty answer, or question and answer, that are then added.
ENDING = {START: 0, SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: 0}


def role_state(role: str | None) -> int:
    """State of a role name; 0 for an unknown or missing one, which any role may replace."""
    name = (role or "").strip().lower()
    return ROLES.index(name) + 1 if name in ROLES else START


def step_cost(before: int, role: int, after: int) -> int | None:
    """Cost of taking a turn of ``role`` as ``after`` behind ``before``; None if not allowed."""
    if (before, after) not in STEPS:
        return None
    inserted, merged = STEPS[before, after]
    return INSERT * len(inserted) + MERGE * merged + RELABEL * (role != after)


def best_paths(start: int, roles: list[int]) -> list[dict[int, tuple[int, int]]]:
    """For each turn, the least cost of every state after it and the state before it."""
    costs, table = {start: 0}, []
    for role in roles:
        row: dict[int, tuple[int, int]] = {}
        for before, cost in costs.items():
            for after in (SYSTEM, USER, ASSISTANT):
                step = step_cost(before, role, after)
                if step is not None and (after not in row or (cost + step, before) < row[after]):
                    row[after] = (cost + step, before)
        table.append(row)
        costs = {state: cost for state, (cost, _) in row.items()}
    return table


def run_costs(roles: list[int]) -> list[int | None]:
    """Least cost between each pair of states over a run of turns, as a flat matrix."""
    out = []
    for start in range(4):
        last = best_paths(start, roles)[-1]
        out += [last[end][0] if end in last else None for end in range(4)]
    return out


def run_states(matrices: list[list[int | None]]) -> list[tuple[int, int]]:
    """States before and after each run on the cheapest way through all of them."""
    costs, back = {START: 0}, []
    for matrix in matrices:
        row: dict[int, tuple[int, int]] = {}
        for before, cost in costs.items():
            for after in range(4):
                step = matrix[4 * before + after]
                if step is not None and (after not in row or (cost + step, before) < row[after]):
                    row[after] = (cost + step, before)
        back.append(row)
        costs = {state: cost for state, (cost, _) in row.items()}
    state = min(costs, key=lambda s: (costs[s] + ENDING[s], s))
    states = []
    for row in reversed(back):
        states.append((row[state][1], state))
        state = row[state][1]
    return states[::-1]


def repaired(turns: list[tuple[int, str]], before: int, after: int, is_last: bool) -> tuple[list[tuple[int, str]], int]:
    """Turns of a run with legal roles, and the cost, given the states around the run.

    The first turn continues the run before if it was merged: its role is then
    given as 0.
    """
    table = best_paths(before, [role for role, _ in turns])
    state, labels = after, []
    for row in reversed(table):
        labels.append(state)
        state = row[state][1]
    out: list[tuple[int, str]] = []
    state, cost = before, table[-1][after][0]
    for (_, text), label in zip(turns, reversed(labels), strict=True):
        inserted, merged = STEPS[state, label]
        out += [(role, "") for role in inserted]
        if merged and out:
            out[-1] = (out[-1][0], f"{out[-1][1]}\n{text}")
        else:
            out.append((START if merged else label, text))
        state = label
    if is_last:
        cost += ENDING[state]
        out += [(role, "") for role in ((USER, ASSISTANT) if state == SYSTEM else (ASSISTANT,) if state == USER else ())]
    return out, cost


def _plain(text: str) -> str:
    """A text whose marks, if it holds any, no longer begin or end a turn."""
    return MARKS.sub("< |", text)


def rendered(turns: list[tuple[int, str]], is_first: bool, is_last: bool) -> str:
    """Text of a run; the texts of all runs of a conversation in a row are the whole of it."""
    out = []
    for n, (role, text) in enumerate(turns):
        if role == START:
            out.append("\n" + _plain(text))
        else:
            out.append((END_MARK if n or not is_first else "") + TURN_MARK.format(role=ROLES[role - 1]) + _plain(text))
    return "".join(out) + (END_MARK if is_last else "")


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows with equal first ``keys`` columns that follow one another, and these columns."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for key, group in groupby(rows, key=lambda row: row[:keys]):
        yield key, [row[keys:] for row in group]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 1000)):
        columns = zip(*part, strict=True)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


COSTS = pa.schema([("conv_id", pa.int64()), ("run", pa.int64()), ("costs", pa.list_(pa.int32()))])
STATES = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "run")] + [(n, pa.int32()) for n in ("place", "n_runs", "before", "after")]
)
RENDERED = pa.schema(
    [("conv_id", pa.int64())]
    + [(n, pa.int32()) for n in ("run", "n_runs", "n_turns", "repair_cost")]
    + [("rendered", pa.string())]
)


def _cost_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((*key, run_costs([role_state(role) for (role,) in turns])) for key, turns in _groups(batches, 2))
    return _batches(rows, COSTS)


def _state_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (conv_id, run, place, len(runs), *around)
        for (conv_id,), runs in _groups(batches, 1)
        for place, ((run, _), around) in enumerate(zip(runs, run_states([c for _, c in runs]), strict=True))
    )
    return _batches(rows, STATES)


def _rendered_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for (conv_id, _, place, n_runs, before, after), turns in _groups(batches, 6):
            is_last = place == n_runs - 1
            known = [(role_state(role), text or "") for role, text in turns]
            fixed, cost = repaired(known, before, after, is_last)
            yield conv_id, place, n_runs, len(turns), cost, rendered(fixed, place == 0, is_last)

    return _batches(rows(), RENDERED)


def _in_runs(turns: DataFrame) -> DataFrame:
    """Distinct turns with ``place``, which rises in their order, and ``run``, which counts every 512 of a conversation.

    Turns are sorted in ranges that may cut a conversation anywhere. How many of
    its turns lie in the ranges before tells where its runs begin. Only long
    conversations need this, of which there are fewer than one for every run.
    """
    order = ["conv_id", "turn", "role", "text"]
    dealt = turns.repartitionByRange(*order[:3], F.left("text", F.lit(DEALT_CHARS))).sortWithinPartitions(*order)
    # The id's high bits are the range, its low 33 bits the place there.
    placed = staged(dealt.withColumn("place", F.monotonically_increasing_id()), "turns")
    parts = placed.groupBy("conv_id", F.expr("shiftright(place, 33)").alias("range")).agg(
        F.count("*").alias("members"), F.min("place").alias("begins")
    )
    within = "PARTITION BY conv_id"
    parts = parts.selectExpr(
        "conv_id AS long_id",
        "range",
        f"sum(members) OVER ({within} ORDER BY range) - members - begins AS shift",
        f"sum(members) OVER ({within}) AS turns",
    )
    parts = F.broadcast(staged(parts.filter(f"turns > {RUN}").drop("turns"), "long-conversations"))
    both = placed.join(parts, F.expr("conv_id <=> long_id AND shiftright(place, 33) = range"), "left")
    return both.select(*order, "place", F.expr(f"coalesce((place + shift) div {RUN}, 0L)").alias("run"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render every conversation with legal roles at the least cost of repair.

    Returns one row for each run of a conversation: ``conv_id``, ``run`` (from 0),
    ``n_runs``, ``n_turns`` (before the repair), ``repair_cost`` and ``rendered``.
    Nearly all conversations have one run; the texts of longer ones are read one
    after another.

    Turns are ordered by ``turn``, null first, then by role and text. Repeated
    rows count once. Null texts are empty, and a null or unknown role is replaced
    like a wrong one. Rows without ``conv_id`` are one conversation. Only
    ``conv_id``, ``turn``, ``role`` and ``text`` are read.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text"
    ).distinct()
    turns = _in_runs(turns)

    def by_run(rows: DataFrame) -> DataFrame:
        return rows.repartition("conv_id", "run").sortWithinPartitions("conv_id", "run", "place")

    costs = (
        by_run(turns.select("conv_id", "run", "place", "role"))
        .select("conv_id", "run", "role")
        .mapInArrow(_cost_rows, "conv_id long, run long, costs array<int>")
    )
    around = (
        costs.repartition("conv_id")
        .sortWithinPartitions("conv_id", "run")
        .mapInArrow(_state_rows, "conv_id long, run long, place int, n_runs int, before int, after int")
    )
    around = staged(around, "run-states").withColumnsRenamed({"conv_id": "of", "run": "of_run", "place": "run_place"})
    known = by_run(turns.join(around, F.expr("conv_id <=> of AND run = of_run")))
    return known.select("conv_id", "run", "run_place", "n_runs", "before", "after", "role", "text").mapInArrow(
        _rendered_rows, "conv_id long, run int, n_runs int, n_turns int, repair_cost int, rendered string"
    )
