"""Scoring of eligible quiz attempts: best attempt, file totals, best totals.

Everything here is a partial (map-side) aggregation keyed by student, so no
group is ever gathered into one task, however large a course or file is.
A file's divisor is a per-file aggregate of a few bytes, joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STUDENT_PROBLEM = ["course_id", "file", "email", "problem_id"]


# Every function takes optional extra leading key columns (``keys``), so one
# plan can score several policy scenarios side by side.


def best_attempts(flagged: DataFrame, keys: tuple = ()) -> DataFrame:
    """Best kept score per (course, file, email, problem), chosen after the rules.
    ``attempts`` counts distinct rows, so repeated rows and several attendance
    matches count once."""
    return (
        flagged.where(F.col("kept") & F.col("email").isNotNull())
        .groupBy(*keys, *STUDENT_PROBLEM)
        .agg(F.max("score").alias("best_score"), F.count_distinct("row_no").alias("attempts"))
    )


def file_divisors(best: DataFrame, keys: tuple = ()) -> DataFrame:
    """Per file, the number of problems anyone validly attempted."""
    return best.groupBy(*keys, "course_id", "file").agg(F.count_distinct("problem_id").alias("divisor"))


# Scores are summed as exact decimals (of each score's shortest decimal form),
# so a total never depends on the order rows reach the aggregate: equal totals
# stay equal across files, partitionings and policies.
EXACT_SUM_TYPE = "decimal(38,18)"


def exact_sum(col: str) -> F.Column:
    return F.sum(F.col(col).cast(EXACT_SUM_TYPE))


def file_totals(best: DataFrame, keys: tuple = ()) -> DataFrame:
    """Normalized total per (course, file, email): best scores summed and divided
    by the file's divisor; unattempted problems count 0."""
    sums = best.groupBy(*keys, "course_id", "file", "email").agg(
        exact_sum("best_score").alias("_sum"), F.count(F.lit(1)).alias("problems")
    )
    return (
        sums.join(file_divisors(best, keys), [*keys, "course_id", "file"])
        .select(*keys, "course_id", "file", "email",
                (F.col("_sum").cast("double") / F.col("divisor")).alias("total"), "problems", "divisor")
    )


def best_totals(totals: DataFrame, keys: tuple = ()) -> DataFrame:
    """Highest file total per (course, email); scores of files are never mixed.
    ``best_file`` is the file giving it, the smallest name on ties."""
    return totals.groupBy(*keys, "course_id", "email").agg(
        F.max("total").alias("best_total"),
        F.min_by("file", F.struct(-F.col("total"), F.col("file"))).alias("best_file"),
        F.count(F.lit(1)).alias("files"),
    )
