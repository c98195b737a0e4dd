"""Chat transcripts with legal turns.

A legal conversation is an optional system turn followed by user and assistant
turns in alternation, with an answer at the end. Each input turn keeps its role
or takes another, joins the turn before it or opens a new one, and empty turns
may come in between. A dynamic program over the states of this automaton finds
the cheapest repair.

Costs add up along a conversation, so the cheapest way through any run of turns
is a small table from state to state, and tables of neighbouring runs combine.
A conversation may therefore be spread over many tasks, however long it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeframe.llm.store import stored

ROLES = ("system", "user", "assistant")
#: States: nothing written yet, or the role of the turn that is open.
START = 3
STATES = 4

RELABEL, MERGE, INSERT = 2.0, 1.0, 3.0
#: An unknown role has to be relabelled; to user or assistant at the same cost.
UNKNOWN = 3

#: What must come between an open turn and a new one of the given role: the empty turns, or None if nothing helps.
BETWEEN: dict[tuple[int, int], tuple[int, ...] | None] = {
    (START, 0): (), (START, 1): (), (START, 2): (1,),
    (0, 0): None, (0, 1): (), (0, 2): (1,),
    (1, 0): None, (1, 1): (2,), (1, 2): (),
    (2, 0): None, (2, 1): (), (2, 2): (1,),
}
#: Empty turns that bring a conversation to a legal end.
ENDING = {START: (), 0: (1, 2), 1: (2,), 2: ()}


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """For each role: the cost from state to state, and whether the turn merges."""
    cost, merges = np.full((4, STATES, STATES), np.inf), np.zeros((4, STATES, STATES), bool)
    for given in range(4):
        for (state, role), between in BETWEEN.items():
            change = 0.0 if given == role else RELABEL
            if between is not None:
                cost[given, state, role] = change + INSERT * len(between)
            if state == role and change + MERGE < cost[given, state, role]:
                cost[given, state, role], merges[given, state, role] = change + MERGE, True
    return cost, merges


COST, MERGES = _steps()


def run_costs(roles: np.ndarray) -> np.ndarray:
    """The least cost of a run of turns from each state to each state."""
    total = np.where(np.eye(STATES, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COST[role][None]).min(1)
    return total


def repair(roles: np.ndarray, before: int, after: int | None = None) -> list[int]:
    """The states after each turn on the cheapest way from ``before`` to ``after``,
    or to the end that is cheapest to complete."""
    reached, came = np.where(np.arange(STATES) == before, 0.0, np.inf), np.zeros((len(roles), STATES), np.int64)
    for k, role in enumerate(roles):
        ways = reached[:, None] + COST[role]
        came[k] = ways.argmin(0)
        reached = ways.min(0)
    if after is None:
        after = int(np.argmin(reached + [INSERT * len(ENDING[s]) for s in range(STATES)]))
    states = [after]
    for k in range(len(roles) - 1, 0, -1):
        states.append(int(came[k, states[-1]]))
    return states[::-1] if len(roles) else []


#: A turn marker inside a text gets a backslash after its first character, and one more if it has some already.
_MARKER = re.compile(r"<(\\*)\|im_(start|end)\|>")


def escaped(text: str) -> str:
    """The text without turn markers of its own; ``unescaped`` brings them back."""
    return _MARKER.sub(r"<\\\1|im_\2|>", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*\|im_(?:start|end)\|>)", r"<\1", text)


def _turn(role: int, text: str = "") -> str:
    return f"<|im_start|>{ROLES[role]}\n{text}"


CLOSE = "<|im_end|>\n"


def render(texts: list[str], roles: np.ndarray, states: list[int], before: int, last: bool) -> tuple[list[str], list[str]]:
    """What each turn adds to the transcript, and what was done to it."""
    added, actions = [], []
    for k, (text, given, state) in enumerate(zip(map(escaped, texts), roles, states)):
        done = [] if given == state else ["relabel"]
        if MERGES[given, before, state]:
            part = "\n" + text
            done.append("merge")
        else:
            empty = BETWEEN[before, state]
            part = (CLOSE if before != START else "") + "".join(_turn(r) + CLOSE for r in empty) + _turn(state, text)
            done += ["insert"] * bool(empty)
        if last and k == len(texts) - 1:
            part += CLOSE + "".join(_turn(r) + CLOSE for r in ENDING[state])
            done += ["complete"] * bool(ENDING[state])
        added.append(part)
        actions.append("+".join(done) or "keep")
        before = state
    return added, actions


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, pa.Table]]:
    """The runs of rows with the same first column, across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_pylist()
        start = 0
        for k, key in enumerate(keys):
            if held and key != held[-1].column(0)[-1].as_py() and k == start == 0:
                yield held[-1].column(0)[-1].as_py(), pa.Table.from_batches(held)
                held = []
            if k + 1 < len(keys) and keys[k + 1] != key:
                yield key, pa.Table.from_batches([*held, batch.slice(start, k + 1 - start)])
                held, start = [], k + 1
        if start < len(keys):
            held.append(batch.slice(start))
    if held:
        yield held[-1].column(0)[-1].as_py(), pa.Table.from_batches(held)


def _roles(table: pa.Table) -> np.ndarray:
    return np.array([ROLES.index(r) if r in ROLES else UNKNOWN for r in (
        (r or "").strip().lower() for r in table.column("role").to_pylist())], np.int64)


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``):
    ``conv_id``, ``turn``, ``position`` (orders the turns of a conversation),
    ``role``, ``new_role``, ``action`` and ``rendered``. The rendered parts of a
    conversation, joined in order of ``position``, are its transcript. Turn markers
    inside a text are escaped.

    Null and unknown roles are relabelled, a null text counts as empty, and turns
    without a number come first. Equal turn numbers are ordered by role and text.
    Turns without a ``conv_id`` form one conversation. Other columns are not read.
    """
    spark = turns.sparkSession
    rows = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", "turn", F.xxhash64("role", "text"), "row"]
    spread = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, first, last = TaskContext.get().partitionId(), None, None
        for key, table in _conversations(batches):
            last = (key, run_costs(_roles(table)).ravel().tolist())
            first = first or last
        ends = [first, last] if first is not last else [first] if first else []
        yield pa.RecordBatch.from_arrays([
            pa.array([task] * len(ends), pa.int32()), pa.array([e[0] for e in ends], pa.int64()),
            pa.array([e[1] for e in ends], pa.list_(pa.float64()))], ["task", "conv_id", "costs"])

    # at most two rows for each task: only these conversations can go on in another one
    runs = sorted(spread.mapInArrow(edges, "task int, conv_id bigint, costs array<double>").collect(),
                  key=lambda r: r["task"])
    split = spark.sparkContext.broadcast(_stitch([(r["task"], r["conv_id"], np.reshape(r["costs"], (STATES, STATES)))
                                                  for r in runs]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for position, (key, table) in enumerate(_conversations(batches)):
            before, after, last = split.value.get((task, key), (START, None, True))
            roles, texts = _roles(table), table.column("text").to_pylist()
            states = repair(roles, before, after)
            added, actions = render(texts, roles, states, before, last)
            place = (task << 40) + np.arange(len(texts))
            yield pa.RecordBatch.from_arrays([
                pa.array(table.column(c).to_pylist(), kind) if kind else pa.array(values) for c, kind, values in (
                    ("conv_id", pa.int64(), None), ("turn", pa.int64(), None), ("", None, place),
                    ("role", pa.string(), None), ("", None, [ROLES[s] for s in states]), ("", None, actions),
                    ("", None, added))],
                ["conv_id", "turn", "position", "role", "new_role", "action", "rendered"])

    return spread.mapInArrow(write, "conv_id bigint, turn bigint, position bigint, role string, new_role string, "
                                    "action string, rendered string")


def _stitch(runs: list[tuple[int, object, np.ndarray]]) -> dict[tuple[int, object], tuple[int, int | None, bool]]:
    """For each run of a conversation that lies in several tasks: the states
    before and after it, and whether it is the last."""
    found, start = {}, 0
    for k in range(1, len(runs) + 1):
        if k < len(runs) and runs[k][1] == runs[start][1]:
            continue
        same = runs[start:k]
        if len(same) > 1:
            reached, came = np.where(np.arange(STATES) == START, 0.0, np.inf), []
            for _, _, costs in same:
                ways = reached[:, None] + costs
                came.append(ways.argmin(0))
                reached = ways.min(0)
            state = int(np.argmin(reached + [INSERT * len(ENDING[s]) for s in range(STATES)]))
            for (task, key, _), back in zip(same[::-1], came[::-1]):
                found[task, key] = (int(back[state]), state, task == same[-1][0])
                state = int(back[state])
        start = k
    return found
