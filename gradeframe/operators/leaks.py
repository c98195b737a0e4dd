"""Quiz problems that later time slots solve better, as when questions leak during the quiz week.

A student's first try at a problem counts once. All that the correlation needs is
how many tries have each slot and score, so tasks count these pairs first, and the
ranks come from a table that does not grow with the number of students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROBLEM = ["course_id", "problem_id"]


def slot_leak_trend(flagged: DataFrame) -> DataFrame:
    """One row per course and problem: ``students``, ``slots``, the mean score in the
    first and in the last slot, Spearman's ``trend`` of scores over slots and its ``z``.

    Of the kept attempts at a problem, whatever their file, the earliest is the first
    try. Attempts without an email, or in a slot without a date, don't count.
    """
    tries = flagged.where("kept AND email IS NOT NULL AND slot_start IS NOT NULL").groupBy("email", *PROBLEM).agg(
        F.min(F.struct("submitted", "slot_start", "score")).alias("first"))
    pairs = tries.groupBy(*PROBLEM, F.col("first.slot_start").alias("slot"), F.col("first.score").alias("score")).agg(
        F.count(F.lit(1)).alias("n"))
    problem = Window.partitionBy(*PROBLEM)

    def rank(name: str):
        """Twice the distance of a value's mean rank from the middle rank: a whole number."""
        upto, same = F.sum("n").over(problem.orderBy(name)), F.sum("n").over(Window.partitionBy(*PROBLEM, name))
        return (2 * upto - same - F.sum("n").over(problem)).cast("double")

    ranked = pairs.select("*", rank("slot").alias("x"), rank("score").alias("y"), F.min("slot").over(problem).alias("start"),
                          F.max("slot").over(problem).alias("end"))
    n, x, y = F.col("n"), F.col("x"), F.col("y")

    def mean(slot: str):
        inside = F.col("slot") == F.col(slot)
        return F.sum(F.when(inside, n * F.col("score"))) / F.sum(F.when(inside, n))

    sums = ranked.groupBy(*PROBLEM).agg(
        F.sum("n").alias("students"), F.count_distinct("slot").alias("slots"), mean("start").alias("first_mean"),
        mean("end").alias("last_mean"), F.sum(n * x * y).alias("xy"), F.sum(n * x * x).alias("xx"), F.sum(n * y * y).alias("yy"))
    trend = F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy"))
    return sums.select(*PROBLEM, "students", "slots", "first_mean", "last_mean", F.round(trend, 6).alias("trend"),
                       F.round(trend * F.sqrt(F.col("students") - 1), 6).alias("z"))
