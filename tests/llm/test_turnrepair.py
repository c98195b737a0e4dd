"""Repair of conversations against all edits that are possible. All chats are made up."""

import hashlib
import itertools

import numpy as np
from pyspark.sql import functions as F

from gradeframe.llm import turnrepair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, signature string"


def cost_of(signature, edits):
    """What the edits cost, or None where they leave no legal conversation."""
    turns, cost, roles = list(signature), 0, ""
    for edit in edits:
        if edit == "I":
            cost, roles = cost + 3, roles + "?"
            continue
        if not turns:
            return None
        letter = turns.pop(0)
        if edit == "D":
            cost += 4
        elif letter == "x":
            return None
        else:
            cost += 3 * letter.isupper() + 3 * (edit == "R")
            roles += "?" if edit == "R" else letter.lower()
    legal = "s" * (len(roles) % 2) + "ua" * (len(roles) // 2)
    fits = len(roles) != 1 and all(a == b or (a == "?" and b != "s") for a, b in zip(roles, legal))
    return cost if fits and not turns else None


def test_edits_equal_the_best_of_all():
    every = ["".join(e) for n in range(8) for e in itertools.product("DIKR", repeat=n)]
    signatures = ["".join(s) for n in range(3) for s in itertools.product("suaoSUAOx", repeat=n)]
    signatures += ["".join(np.random.default_rng(k).choice(list("suaoSUAOx"), 3)) for k in range(25)]
    endings = sorted({s[::-1] for s in signatures})
    for ending, found in zip(endings, turnrepair.cheapest_edits(iter(endings)), strict=True):
        possible = [(cost, edits) for edits in every if (cost := cost_of(ending[::-1], edits)) is not None]
        assert found == min(possible)


def test_long_conversation_and_shared_endings(spark):
    rows = [(9, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.", "") for t in range(30_001)]
    rows += [(k, t, "user" if t % 2 else "assistant", f"Line {t}.", "") for k in range(10, 60) for t in range(k % 7 + 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = turnrepair.plan_repairs(turns)
    found = {r.conv_id: r for r in plans.collect()}
    assert len(found) == 51 and found[9].cost == 3 and found[9].audit == "K" * 30_001 + "I"
    repaired = turnrepair.apply_repairs(turns, plans)
    legal = repaired.groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(
        "position", "role"))), lambda t: F.substring(t["role"], 1, 1)), "").alias("roles"))
    assert legal.where(~F.col("roles").rlike("^(ua)*$")).count() == 0


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = turnrepair.plan_repairs(turns)
    assert plans.count() == turnrepair.text_digests(turnrepair.apply_repairs(turns, plans)).count() == 0
