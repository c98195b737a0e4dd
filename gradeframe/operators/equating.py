"""Quiz totals made comparable between files whose problems differ in difficulty.

Per course, students have abilities and problems have eases, which together give
the chance of each answer (a Rasch model with a penalty on large values). Given
the eases, each student's ability is a small problem of its own. So only the
eases are fitted together, by Newton steps: tasks add up what their students say
about them, and the sums, whose size depends on the number of problems alone,
give the next step of a course.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeframe.session import checkpoint_root

#: The eases are settled once no step moves one by more.
SETTLED = 1e-7
LONGEST_STEP = 2.0
MOST_STEPS = 200

STATE = "course_id string, problem_ids array<bigint>, solved array<double>, ease array<double>, moved double"


def abilities(answered: np.ndarray, ease: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Each student's best ability, given which problems (columns) they answered and their summed scores."""
    low, high = scores - answered.sum(1), scores.astype(float)
    found = (low + high) / 2
    for _ in range(200):
        chance = answered / (1 + np.exp(-(found[:, None] + ease)))
        over = found + chance.sum(1) - scores
        if np.abs(over).max(initial=0) < 1e-12:
            break
        low, high = np.where(over <= 0, found, low), np.where(over > 0, found, high)
        step = found - over / (1 + (chance * (1 - chance)).sum(1))
        found = np.where((step >= low) & (step <= high), step, (low + high) / 2)
    return found


def _by_course(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """The students of each course in a batch, which problems they answered, the eases and the abilities."""
    for batch in batches:
        for course, students in batch.groupby("course_id", sort=False):
            ids, ease = np.asarray(students["problem_ids"].iloc[0]), np.asarray(students["ease"].iloc[0])
            answered = np.zeros((len(students), len(ids)))
            answered[np.repeat(np.arange(len(students)), students["answered"].str.len()),
                     np.searchsorted(ids, np.concatenate(students["answered"].to_list()))] = 1
            yield course, students, answered, ease, abilities(answered, ease, students["score"].to_numpy())


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the students of a batch say about the eases: expected scores, and how these respond."""
    for course, students, answered, ease, ability in _by_course(batches):
        chance = answered / (1 + np.exp(-(ability[:, None] + ease)))
        weight = chance * (1 - chance)
        response = np.diag(weight.sum(0)) - weight.T @ (weight / (1 + weight.sum(1))[:, None])
        yield pd.DataFrame({"course_id": [course], "problem_ids": [students["problem_ids"].iloc[0]], "solved": [students["solved"].iloc[0]],
                            "ease": [ease], "expected": [chance.sum(0)], "response": [response.ravel()]})


def _step(parts: pd.DataFrame) -> pd.DataFrame:
    ease = np.asarray(parts["ease"].iloc[0])
    slope = np.sum(parts["expected"].to_list(), axis=0) - parts["solved"].iloc[0] + ease
    response = np.sum(parts["response"].to_list(), axis=0).reshape(len(ease), -1) + np.eye(len(ease))
    step = np.clip(np.linalg.solve(response, slope), -LONGEST_STEP, LONGEST_STEP)
    return pd.DataFrame({"course_id": parts["course_id"].iloc[:1], "problem_ids": parts["problem_ids"].iloc[:1],
                         "solved": parts["solved"].iloc[:1], "ease": [ease - step], "moved": [np.abs(step).max()]})


def _equated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, students, answered, ease, ability in _by_course(batches):
        chance = 1 / (1 + np.exp(-(ability[:, None] + ease)))
        yield students[["course_id", "email"]].assign(problems=answered.sum(1).astype("int64"), equated_total=chance.mean(1))


def answers(best: DataFrame, totals: DataFrame) -> DataFrame:
    """Every problem of the files that a student has a total in, once, with the student's best score on it or 0."""
    asked = totals.select("course_id", "file", "email").join(
        best.select("course_id", "file", "problem_id").distinct(), ["course_id", "file"]).select("course_id", "email", "problem_id").distinct()
    scores = best.groupBy("course_id", "email", "problem_id").agg(F.max("best_score").alias("score"))
    return asked.join(scores, ["course_id", "email", "problem_id"], "left").withColumn(
        "score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("score", F.lit(0.0)))))


def equated_totals(best: DataFrame, totals: DataFrame, best_totals: DataFrame) -> DataFrame:
    """One row per student: the number of ``problems`` answered, ``best_total``, and
    ``equated_total``, the score that the student could expect over all problems of the course."""
    checkpoint_root(best.sparkSession)
    each = answers(best, totals).checkpoint()
    students = each.groupBy("course_id", "email").agg(
        F.collect_list("problem_id").alias("answered"), F.sum("score").alias("score")).checkpoint()
    problems = each.groupBy("course_id", "problem_id").agg(F.sum("score").alias("solved"))
    state = problems.groupBy("course_id").agg(F.array_sort(F.collect_list(F.struct("problem_id", "solved"))).alias("p")).select(
        "course_id", F.col("p.problem_id").alias("problem_ids"), F.col("p.solved").alias("solved"),
        F.transform("p", lambda _: F.lit(0.0)).alias("ease"), F.lit(None).cast("double").alias("moved")).checkpoint()
    for _ in range(MOST_STEPS):
        sums = students.join(state.drop("moved"), "course_id").mapInPandas(_add_up, (
            "course_id string, problem_ids array<bigint>, solved array<double>, ease array<double>, expected array<double>, response array<double>"))
        state = sums.groupBy("course_id").applyInPandas(_step, STATE).checkpoint()
        if (state.agg(F.max("moved")).first()[0] or 0) < SETTLED:
            break
    else:
        raise RuntimeError("the eases of the problems do not settle")
    found = students.join(state.drop("solved", "moved"), "course_id").mapInPandas(
        _equated, "course_id string, email string, problems bigint, equated_total double")
    return best_totals.join(found, ["course_id", "email"]).select("course_id", "email", "problems", "best_total", "equated_total")
