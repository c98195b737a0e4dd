"""Data-quality reports over the raw exports, before anything is graded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeframe.functions import parse_percent, parse_percent_digits


def _outer_trimmed_lower(email) -> F.Column:
    return F.lower(F.regexp_replace(F.col(email), r"^\s+|\s+$", ""))


def roster_quality(roster: DataFrame) -> DataFrame:
    """Per course: rows, logins, repeated logins, missing and upper-case emails,
    rows without a student number."""
    per_login = roster.groupBy("course_id", "login").agg(F.count(F.lit(1)).alias("n"))
    login_stats = per_login.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("logins"), F.count(F.when(F.col("n") >= 2, 1)).alias("repeated_logins"))
    row_stats = roster.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("email").isNull(), 1)).alias("null_emails"),
        F.count(F.when(F.col("email") != F.lower("email"), 1)).alias("cased_emails"),
        F.count(F.when(F.col("student_num").isNull(), 1)).alias("students_no_number"),
    )
    return row_stats.join(login_stats, "course_id").select(
        "course_id", "rows", "logins", "repeated_logins", "null_emails", "cased_emails", "students_no_number")


def gradebook_roster_reconciliation(gradebook: DataFrame, roster: DataFrame) -> DataFrame:
    """Logins on one side only: enrolled but not on the roster, or the reverse."""
    gb = (gradebook.where((F.col("row_no") >= 2) & F.col("login").isNotNull())
          .groupBy("course_id", "login").agg(F.count(F.lit(1)).alias("gradebook_rows")))
    ro = (roster.where(F.col("login").isNotNull())
          .groupBy("course_id", "login").agg(F.count(F.lit(1)).alias("roster_rows")))
    j = gb.join(ro, ["course_id", "login"], "full_outer")
    return j.where(F.col("gradebook_rows").isNull() | F.col("roster_rows").isNull()).select(
        "course_id", "login",
        F.when(F.col("roster_rows").isNull(), F.lit("gradebook only")).otherwise(F.lit("roster only"))
        .alias("status"),
        F.coalesce("gradebook_rows", F.lit(0)).cast("long").alias("gradebook_rows"),
        F.coalesce("roster_rows", F.lit(0)).cast("long").alias("roster_rows"),
    )


def attendance_unmatched(attendance: DataFrame, roster: DataFrame) -> DataFrame:
    """Attendance rows whose email matches no roster email exactly; ``case_only``
    when it does after lower-casing both."""
    exact = roster.where(F.col("email").isNotNull()).select("course_id", "email").distinct()
    folded = (roster.where(F.col("email").isNotNull())
              .select("course_id", F.lower("email").alias("_lower")).distinct()
              .withColumn("case_only", F.lit(True)))
    return (
        attendance.where(F.col("email").isNotNull())
        .join(exact, ["course_id", "email"], "left_anti")
        .withColumn("_lower", F.lower("email"))
        .join(folded, ["course_id", "_lower"], "left")
        .select("course_id", "sheet", "row_no", "email", F.coalesce("case_only", F.lit(False)).alias("case_only"))
    )


def email_case_conflicts(roster: DataFrame, attendance: DataFrame, subs: DataFrame) -> DataFrame:
    """Emails written with different case or outer spaces across roster,
    attendance and quiz exports of one course."""
    emails = (
        roster.select("course_id", "email")
        .unionByName(attendance.select("course_id", "email"))
        .unionByName(subs.select("course_id", "email"))
        .where(F.col("email").isNotNull())
    )
    per_text = emails.groupBy("course_id", "email").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_text.withColumn("folded", _outer_trimmed_lower("email"))
        .groupBy("course_id", "folded")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def duplicate_attempt_rows(subs: DataFrame) -> DataFrame:
    """Quiz export rows that occur more than once. A file numbers its rows, so rows
    with the same number are copies, and the submitted code need not be read."""
    return (subs.groupBy("course_id", "file", "row_no").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def total_report_anomalies(total_reports: DataFrame) -> DataFrame:
    """Total-score rows that will grade oddly, with their issues in a fixed order."""
    t, m = F.col("total_score"), F.col("max_points")
    issues = F.array_compact(F.array(
        F.when(F.col("login").isNull(), F.lit("null login")),
        F.when(t.isNull(), F.lit("null total")),
        F.when(t < 0, F.lit("negative total")),
        F.when(t > m, F.lit("above maximum")),
        F.when(m <= 0, F.lit("non-positive maximum")),
    ))
    return total_reports.select("course_id", "file", "row_no", issues.alias("issues")).where(F.size("issues") > 0)


def points_possible_check(assignments: DataFrame) -> DataFrame:
    """Assignments whose points possible cannot scale a fraction into points."""
    pp = F.col("points_possible")
    return assignments.where(pp.isNull() | (pp <= 0)).select("course_id", "position", "header", "points_text")


def percent_mode_differences(subs: DataFrame, problem_reports: DataFrame) -> DataFrame:
    """Rows whose percent gives a different score read as a decimal than read
    from its digits only."""
    rows = (
        subs.select(F.lit("quiz_submissions").alias("source"), "course_id", "file", "row_no", "pct")
        .unionByName(problem_reports.select(F.lit("problem_reports").alias("source"), "course_id", "file",
                                            "row_no", "pct"))
    )
    dec, dig = parse_percent("pct"), parse_percent_digits("pct")
    return rows.select("*", dec.alias("decimal_score"), dig.alias("digits_score")).where(
        ~F.col("decimal_score").eqNullSafe(F.col("digits_score")))
