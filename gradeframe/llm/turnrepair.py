"""Repair of damaged conversations at the least cost.

A conversation is known by its signature: one letter per turn for its role and
its fault. What a repair costs from some turn on depends only on the rest of the
signature and on the turns that the grammar allows next. Signatures are therefore
sorted from their ends, where they share most: each shared ending is one node of
an automaton, and its cost and cheapest edits are worked out once for all
conversations that end so. A task keeps only the nodes of the signature at hand.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. The edits are:

* ``K``: keep a turn (free).
* ``R``: give it the role user or assistant (3).
* ``D``: delete it (4). Blank turns and repeated ones must go.
* ``I``: insert an empty turn of a user or assistant (3).

A turn that is cut off in the middle of a sentence costs 3 more unless deleted.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeframe.llm.store import stored

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: After nothing, a system, a user and an assistant turn: the role that may follow, and where it leads.
FOLLOWS = [("u", 2), ("u", 2), ("a", 3), ("u", 2)]
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = (0, 3)

#: For each of these four states: the cost from here on, the next edit, and the state after it.
Node = list[tuple[float, str, int]]

ORDER = ["turn", "role", "text_key"]


def _with_insertions(node: Node) -> Node:
    """``node`` where an inserted turn may come first."""
    changed = True
    while changed:
        changed = False
        for state, (_, after) in enumerate(FOLLOWS):
            if (option := (node[after][0] + INSERT, "I", after)) < node[state]:
                node[state], changed = option, True
    return node


END = _with_insertions([(0 if state in COMPLETE else float("inf"), "", state) for state in range(4)])


def node_before(letter: str, rest: Node) -> Node:
    """The node of an ending that has one more turn in front of ``rest``."""
    role, more = letter.lower(), CUT_OFF if letter.isupper() else 0
    node = []
    for state, (wanted, after) in enumerate(FOLLOWS):
        options = [(DELETE + rest[state][0], "D", state)]
        if role != "x":
            options.append((RELABEL + more + rest[after][0], "R", after))
        if role == wanted:
            options.append((more + rest[after][0], "K", after))
        if role == "s" and state == 0:
            options.append((more + rest[1][0], "K", 1))
        node.append(min(options))
    return _with_insertions(node)


def cheapest_edits(endings: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits for each signature, which are given backwards and in order.
    Of equally cheap edits, those that come first in the alphabet."""
    nodes, last = [END], ""
    for ending in endings:
        del nodes[len(os.path.commonprefix([last, ending])) + 1:]
        for letter in ending[len(nodes) - 1:]:
            nodes.append(node_before(letter, nodes[-1]))
        edits, at, state = [], len(ending), 0
        while (choice := nodes[at][state])[1]:
            edits.append(choice[1])
            state = choice[2]
            at -= choice[1] != "I"
        yield int(nodes[len(ending)][0][0]), "".join(edits)
        last = ending


def _turns(turns: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce(
        F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("text_key"))


def _letter(fault: Column, initial: Column) -> Column:
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(role)).otherwise(role)


def diagnose(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``signature``, the number of ``blank``,
    ``duplicate`` and ``truncated`` turns, of ``illegal`` successions of roles, and
    of ``gaps`` in the numbers of its turns."""
    spoken = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy("turn")) > 1
    rows = _turns(turns).select("conv_id", *ORDER, (spoken == "").alias("blank"), (~F.substring(spoken, -1, 1).isin(
        ".", "!", "?")).alias("cut_off")).withColumn("seen", seen)
    fault = F.when(F.col("blank"), "blank").when(F.col("seen"), "duplicate").when(F.col("cut_off"), "truncated").otherwise("")
    rows = rows.withColumn("fault", fault).withColumn("initial", F.substring("role", 1, 1)).select(
        "conv_id", *ORDER, "seen", "initial", "fault", _letter(F.col("fault"), F.col("initial")).alias("letter"))
    faults = ["blank", "duplicate", "truncated"]

    def summary(conversation: int | None) -> dict:
        return {"conv_id": conversation, "letters": [], "illegal": 0, "gaps": 0, **dict.fromkeys(faults, 0)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, before, number = None, None, None
        for batch in batches:
            done = []
            for conversation, turn, initial, fault, letter in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "turn", "initial", "fault", "letter"))):
                if found is None or found["conv_id"] != conversation:
                    done += [found] if found else []
                    found, before, number = summary(conversation), None, None
                elif before + initial not in ("su", "ua", "au"):
                    found["illegal"] += 1
                if number is not None and turn > number:
                    found["gaps"] += turn - number - 1
                if fault:
                    found[fault] += 1
                found["letters"].append(letter)
                before, number = initial, turn
            yield table(done)
        yield table([found] if found else [])

    def table(done: list[dict]) -> pa.RecordBatch:
        numbers = {c: pa.array([f[c] for f in done], pa.int64()) for c in ("conv_id", "gaps", *faults, "illegal")}
        return pa.RecordBatch.from_pydict(numbers | {"signature": pa.array(["".join(f["letters"]) for f in done], pa.string())})

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "seen").mapInArrow(
        run, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, signature string")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The ``diagnose`` rows with ``cost`` and ``audit``, the letters of the cheapest edits in order.

    Turns follow their number, those without one first, then role and text. Null
    roles and texts count as empty, turns without ``conv_id`` as one conversation.
    Of equally cheap repairs the one whose letters come first in the alphabet
    counts. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes: list[pa.RecordBatch] = []

        def endings() -> Iterator[str]:
            for batch in batches:
                sizes.append(batch)
                yield from batch["ending"].to_pylist()

        found: list[tuple[int, str]] = []
        for one in cheapest_edits(endings()):
            found.append(one)
            if len(found) == len(sizes[-1]):
                costs, audits = zip(*found)
                yield pa.RecordBatch.from_pydict({"signature": sizes[-1]["signature"], "cost": pa.array(costs, pa.int64()),
                                                  "audit": pa.array(audits, pa.string())})
                found = []

    diagnoses = stored(diagnose(turns))
    endings = stored(diagnoses.select("signature", F.reverse("signature").alias("ending")).distinct())
    plans = stored(endings.repartitionByRange("ending").sortWithinPartitions("ending").mapInArrow(
        run, "signature string, cost bigint, audit string"))
    return diagnoses.join(plans, "signature")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, a row per turn: ``conv_id``, ``position``, ``role``,
    ``text`` and ``edit`` (``K``, ``R`` or ``I``).

    The turns of a conversation pass through one task in order, one at a time.
    """
    schema = "conv_id bigint, position bigint, role string, text string, edit string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, state, position = None, "", 0, 0, 0
        for batch in batches:
            out = []

            def put(role: str, text: str, edit: str) -> None:
                nonlocal position
                out.append((conversation, position, role, text, edit))
                position += 1

            def insert() -> None:
                nonlocal at, state
                while audit[at:at + 1] == "I":
                    wanted, state = FOLLOWS[state]
                    put(ROLES[wanted], "", "I")
                    at += 1

            for key, edits, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if edits is not None:
                    conversation, audit, at, state, position = key, edits, 0, 0, 0
                else:
                    edit = audit[at]
                    at += 1
                    if edit == "K":
                        state = "sua".index(role[0]) + 1
                        put(role, text, "K")
                    elif edit == "R":
                        wanted, state = FOLLOWS[state]
                        put(ROLES[wanted], text, "R")
                insert()
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
                list(zip(*out)) or [()] * 5, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))],
                names=["conv_id", "position", "role", "text", "edit"])

    both = plans.select("conv_id", "audit").unionByName(_turns(turns), allowMissingColumns=True)
    return both.withColumn("is_turn", F.col("audit").isNull()).repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_turn", *ORDER).mapInArrow(run, schema)


def text_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation as one text of lines ``role:text``,
    which is read in order and never held whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            done = []
            for conversation, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if found is None or found[0] != conversation:
                    done += [(found[0], found[1].hexdigest())] if found else []
                    found = conversation, hashlib.sha256()
                else:
                    found[1].update(b"\n")
                found[1].update(f"{role}:{text}".encode())
            yield table(done)
        yield table([(found[0], found[1].hexdigest())] if found else [])

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([d[0] for d in done], pa.int64()),
                                           "sha256": pa.array([d[1] for d in done], pa.string())})

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        run, "conv_id bigint, sha256 string")
