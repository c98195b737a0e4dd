"""Landing of raw exports into typed rows, with whole-file quarantine.

A quiz export is accepted or rejected as a whole: one unreadable score or time
rejects the file, because grading part of a file would change its divisor.
The per-file verdict is one small aggregate (a row per file); the rows are then
kept with an anti-join against the rejected files, which Spark broadcasts only
when the measured size of that list allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeframe.functions import (export_name_parts, format_id, is_present, parse_percent, parse_submitted,
                                  slot_end, slot_start, time_of_day_ok)
from gradeframe.policy import DEFAULT_POLICY, QuizPolicy

FILE_KEY = ["course_id", "file"]

LANDED_COLUMNS = [
    "course_id", "file", "row_no", "email", "student", "problem_id", "title", "score", "submitted",
    "day", "hour", "version", "slot_start", "slot_end",
]

REJECT_BAD_NAME = "bad name"
REJECT_BAD_SCORE = "bad score"
REJECT_BAD_TIME = "bad time"


def parse_quiz_rows(subs: DataFrame, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    """Typed view of every quiz export row (no rows dropped): score, submitted
    time, name parts and slot window, plus per-row parse flags."""
    parts = export_name_parts("file")
    return (
        subs.select(
            "course_id", "file", "row_no", "email", "student", "problem_id", "title", "assignment_title", "pct",
            parse_percent("pct").alias("score"),
            parse_submitted("submitted_text").alias("submitted"),
            parts.alias("_name"),
        )
        .select(
            "*",
            F.col("_name.day").alias("day"),
            F.col("_name.hour").alias("hour"),
            F.col("_name.version").alias("version"),
            F.col("_name.name_ok").alias("name_ok"),
        )
        .drop("_name")
        .withColumn("slot_start", slot_start("day", "hour", policy))
        .withColumn("slot_end", slot_end("slot_start", policy))
    )


def quiz_file_checks(subs: DataFrame) -> DataFrame:
    """One row per quiz export file with its first failing check (or null).

    Order of checks: the name rule, then every score, then every time."""
    parts = export_name_parts("file")
    return (
        subs.groupBy(*FILE_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.bool_or(parse_percent("pct").isNull()).alias("_bad_score"),
            F.bool_or(parse_submitted("submitted_text").isNull()).alias("_bad_time"),
        )
        .select(
            *FILE_KEY,
            F.when(~parts["name_ok"], F.lit(REJECT_BAD_NAME))
            .when(F.col("_bad_score"), F.lit(REJECT_BAD_SCORE))
            .when(F.col("_bad_time"), F.lit(REJECT_BAD_TIME))
            .alias("reason"),
            "rows",
        )
    )


def rejected_quiz_files(subs: DataFrame) -> DataFrame:
    """``(course_id, file, reason, rows)`` of rejected quiz export files."""
    return quiz_file_checks(subs).where(F.col("reason").isNotNull())


def quiz_file_quarantine(subs: DataFrame) -> DataFrame:
    """Rejected quiz files with the first failing check, their row count and
    the number of distinct (exact) emails they carry."""
    rejected = rejected_quiz_files(subs)
    emails = (
        subs.where(F.col("email").isNotNull())
        .join(rejected.select(*FILE_KEY), FILE_KEY, "left_semi")
        .groupBy(*FILE_KEY)
        .agg(F.count_distinct("email").alias("emails"))
    )
    return (
        rejected.join(emails, FILE_KEY, "left")
        .select(*FILE_KEY, "reason", "rows", F.coalesce("emails", F.lit(0)).cast("long").alias("emails"))
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The rows of accepted quiz files, from the rows of all as ``parse_quiz_rows`` gives them."""
    named = parsed.where(F.col("name_ok"))
    rejected = named.groupBy(*FILE_KEY).agg(
        F.bool_or(F.col("score").isNull() | F.col("submitted").isNull()).alias("_bad")).where("_bad").select(*FILE_KEY)
    return named.join(rejected, FILE_KEY, "left_anti").drop("name_ok")


def land_quiz_rows(subs: DataFrame, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    """Rows of accepted quiz files, typed, with the raw ``pct`` and
    ``assignment_title`` kept for the audit log."""
    return accepted_rows(parse_quiz_rows(subs, policy))


def land_quiz_attempts(subs: DataFrame, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    """Typed attempts of every accepted quiz export file; repeated rows stay."""
    return land_quiz_rows(subs, policy).select(*LANDED_COLUMNS)


def submission_index(subs: DataFrame) -> DataFrame:
    """Who submitted to which quiz export file, rejected files included."""
    return (
        subs.where(F.col("email").isNotNull())
        .groupBy("course_id", "email", "file")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("row_no").alias("first_row_no"))
    )


def land_attendance(attendance: DataFrame) -> DataFrame:
    """Typed attendance marks of every sheet."""
    return attendance.select(
        "course_id", "sheet", "row_no", "email", "login",
        format_id("student_num").alias("student_num_text"),
        is_present("present_text").alias("present"),
        "time_out",
        time_of_day_ok("time_out").alias("time_out_ok"),
        "comments",
    )


# ---------------------------------------------------------------- single-assignment reports

KIND_PROBLEM = "problem report"
KIND_TOTAL = "total report"
KIND_UNKNOWN = "unknown"


def report_file_quarantine(problem_reports: DataFrame, total_reports: DataFrame) -> DataFrame:
    """Single-assignment report files that cannot be graded as a whole."""
    bad_score = (
        problem_reports.groupBy(*FILE_KEY)
        .agg(F.bool_or(parse_percent("pct").isNull()).alias("bad"))
    )
    repeated = (
        problem_reports.groupBy(*FILE_KEY, "email", "problem_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*FILE_KEY).distinct()
        .withColumn("repeated", F.lit(True))
    )
    problem_rejects = (
        bad_score.join(repeated, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            F.lit("problem_reports").alias("source"),
            F.when(F.col("bad"), F.lit("bad score"))
            .when(F.col("repeated"), F.lit("repeated problem")).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
    total_rejects = (
        total_reports.where(F.col("login").isNotNull())
        .groupBy(*FILE_KEY, "login").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*FILE_KEY).distinct()
        .select(*FILE_KEY, F.lit("total_reports").alias("source"), F.lit("repeated login").alias("reason"))
    )
    return problem_rejects.unionByName(total_rejects)


def usable_problem_reports(problem_reports: DataFrame, total_reports: DataFrame) -> DataFrame:
    rejected = report_file_quarantine(problem_reports, total_reports).where(F.col("source") == "problem_reports")
    return problem_reports.join(rejected.select(*FILE_KEY), FILE_KEY, "left_anti")


def usable_total_reports(problem_reports: DataFrame, total_reports: DataFrame) -> DataFrame:
    rejected = report_file_quarantine(problem_reports, total_reports).where(F.col("source") == "total_reports")
    return total_reports.join(rejected.select(*FILE_KEY), FILE_KEY, "left_anti")


def land_report_exports(problem_reports: DataFrame, total_reports: DataFrame) -> DataFrame:
    """Typed score rows of both single-assignment export kinds, rejected files set aside."""
    probs = usable_problem_reports(problem_reports, total_reports).select(
        *FILE_KEY, "row_no", F.lit(KIND_PROBLEM).alias("kind"), "email",
        F.lit(None).cast("string").alias("login"), "problem_id",
        parse_percent("pct").alias("score"),
        F.lit(None).cast("double").alias("total_score"), F.lit(None).cast("double").alias("max_points"),
    )
    totals = usable_total_reports(problem_reports, total_reports).select(
        *FILE_KEY, "row_no", F.lit(KIND_TOTAL).alias("kind"), "email", "login",
        F.lit(None).cast("long").alias("problem_id"), F.lit(None).cast("double").alias("score"),
        "total_score", "max_points",
    )
    return probs.unionByName(totals)


def classify_exports(export_files: DataFrame, quiz_submissions: DataFrame, problem_reports: DataFrame,
                     total_reports: DataFrame) -> DataFrame:
    """Kind of each uploaded export from its header row, and its landed row count."""
    files = export_files.groupBy(*FILE_KEY).agg(F.min("headers").alias("headers"))
    counts = (
        quiz_submissions.select(*FILE_KEY)
        .unionByName(problem_reports.select(*FILE_KEY))
        .unionByName(total_reports.select(*FILE_KEY))
        .groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    )
    kind = (
        F.when(F.array_contains("headers", "Problem ID"), F.lit(KIND_PROBLEM))
        .when(F.array_contains("headers", "SID"), F.lit(KIND_TOTAL))
        .otherwise(F.lit(KIND_UNKNOWN))
    )
    return files.join(counts, FILE_KEY, "left").select(
        *FILE_KEY, kind.alias("kind"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
