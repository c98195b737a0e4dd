"""Audit tables: every dropped or flagged attempt, and every missing grade.

The reasons of an ungraded student are aggregated per (course, email) first
(a handful of distinct reason texts) and then joined, instead of scanning the
violations once per student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeframe.functions import format_id, seconds_between
from gradeframe.policy import IGNORED_SUFFIX, RULE_ORDER

REASON_REJECTED = "File rejected"
REASON_NOT_IN_GRADEBOOK = "Not in gradebook"
REASON_NO_SUBMISSION = "No submission"

VIOLATION_COLUMNS = [
    "course_id", "file", "row_no", "student", "email", "student_num_text", "reason", "submitted", "pct", "title",
    "assignment_title", "present", "cutoff", "seconds_past_due",
]


def quiz_violations(flagged: DataFrame) -> DataFrame:
    """One row per reason of each flagged attempt, ignored reasons included."""
    past = seconds_between("cutoff", "submitted")
    return flagged.select(
        "course_id", "file", "row_no", "student", "email",
        format_id("student_num").alias("student_num_text"),
        F.explode("reasons").alias("reason"),
        "submitted", "pct", "title", "assignment_title", "present", "cutoff",
        F.when(past > 0, past).alias("seconds_past_due"),
    ).select(*VIOLATION_COLUMNS)


def rule_number(reason) -> F.Column:
    """Position of a reason's rule in rule order (ignored reasons rank with their rule)."""
    r = F.col(reason) if isinstance(reason, str) else reason
    base = F.when(r.endswith(IGNORED_SUFFIX),
                  r.substr(F.lit(1), F.length(r) - F.lit(len(IGNORED_SUFFIX)))).otherwise(r)
    out = F.lit(len(RULE_ORDER) + 1)
    for i, name in reversed(list(enumerate(RULE_ORDER, start=1))):
        out = F.when(base == F.lit(name), F.lit(i)).otherwise(out)
    return out


def reasons_by_student(violations: DataFrame) -> DataFrame:
    """``(course_id, email, reasons)``: an email's distinct reasons over all the
    course's files, in first-seen order by file name then rule order."""
    firsts = (
        violations.where(F.col("email").isNotNull())
        .groupBy("course_id", "email", "reason")
        .agg(F.min(F.struct(F.col("file"), rule_number("reason").alias("rule"))).alias("first"))
    )
    ordered = F.array_sort(F.collect_list(F.struct(F.col("first"), F.col("reason"))))
    return firsts.groupBy("course_id", "email").agg(
        F.array_join(F.transform(ordered, lambda x: x["reason"]), ", ").alias("violation_reasons")
    )


def quiz_ungraded(subs: DataFrame, rejected_files: DataFrame, violations: DataFrame, posted: DataFrame,
                  destinations: DataFrame) -> DataFrame:
    """Submitters left without a grade (with reasons) and enrolled students who
    submitted nothing. Courses without a destination column give no rows."""
    courses = destinations.select("course_id")
    graded = posted.where(F.col("points").isNotNull()).select("course_id", "email").distinct()
    rejected = rejected_files.select("course_id", "file", F.lit(True).alias("_rejected"))
    submitted = (
        subs.where(F.col("email").isNotNull()).select("course_id", "email", "file").distinct()
        .join(courses, "course_id", "left_semi")
    )
    part1 = (
        submitted.join(graded, ["course_id", "email"], "left_anti")
        .join(rejected, ["course_id", "file"], "left")
        .join(reasons_by_student(violations), ["course_id", "email"], "left")
        .select(
            "course_id", "email", "file",
            F.when(F.col("_rejected"), F.lit(REASON_REJECTED))
            .otherwise(F.coalesce("violation_reasons", F.lit(REASON_NOT_IN_GRADEBOOK))).alias("reasons"),
        )
    )
    part2 = (
        posted.where(F.col("email").isNotNull()).select("course_id", "email").distinct()
        .join(submitted, ["course_id", "email"], "left_anti")
        .select("course_id", "email", F.lit(None).cast("string").alias("file"),
                F.lit(REASON_NO_SUBMISSION).alias("reasons"))
    )
    return part1.unionByName(part2)


def quiz_ungraded_violations(violations: DataFrame, ungraded: DataFrame) -> DataFrame:
    """Violation rows of students who ended up without a quiz grade."""
    return violations.join(ungraded.select("course_id", "email"), ["course_id", "email"], "left_semi").select(
        *VIOLATION_COLUMNS)


def ungraded_reason_counts(ungraded: DataFrame) -> DataFrame:
    """Ungraded students per course and single reason."""
    return (
        ungraded.select("course_id", "email", F.explode(F.split("reasons", ", ")).alias("reason"))
        .groupBy("course_id", "reason")
        .agg(F.count_distinct("email").alias("students"))
    )


def quiz_feedback(grades: DataFrame, flagged: DataFrame, best: DataFrame, best_totals: DataFrame) -> DataFrame:
    """How each quiz grade came about: for every file that the student submitted to and
    every problem attempted in it, the counted score, the attempts and the reasons that rules gave.

    A problem that only others have a valid attempt at counts 0, one that nobody has counts for no one (null).
    """
    file, problem = ["course_id", "file"], ["course_id", "file", "problem_id"]
    own = flagged.where(F.col("email").isNotNull()).groupBy(*problem, "email").agg(
        F.count_distinct("row_no").alias("attempts"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"))
    counted = best.select(*problem, F.lit(0.0).alias("counted")).distinct()
    entries = (
        own.select(*file, "email").distinct().join(flagged.select(*problem).distinct(), file)
        .join(own, [*problem, "email"], "left")
        .join(best.select(*problem, "email", "best_score"), [*problem, "email"], "left")
        .join(counted, problem, "left")
        .select("course_id", "email", F.struct(
            "file", "problem_id", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.coalesce("best_score", "counted").alias("score"),
            F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons")).alias("entry"))
    )
    problems = entries.groupBy("course_id", "email").agg(F.array_sort(F.collect_list("entry")).alias("problems"))
    return (
        grades.select("course_id", "row_no", "email", "student", "points").distinct()
        .join(problems, ["course_id", "email"])
        .join(best_totals.select("course_id", "email", F.col("best_file").alias("graded_file")), ["course_id", "email"], "left")
        .select("course_id", "row_no", "email", "student", "points", "graded_file", "problems")
    )
