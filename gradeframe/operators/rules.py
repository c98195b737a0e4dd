"""Deadline, attendance and quiz-version rules over landed quiz attempts.

Rules run in order and a rule only sees the survivors of the earlier ones: a
late attempt is logged only as late; an absent student (when attendance is
enforced) is not checked for the version. An unenforced rule keeps the attempt
and logs its reason with `` (ignored)``.

The rule parameters are Columns, so one plan can evaluate several policies at
once (see ``operators.whatif``); with a fixed policy they are literals and fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeframe.functions import at_time_of_day, is_present, version_matches
from gradeframe.policy import (DEFAULT_POLICY, IGNORED_SUFFIX, REASON_ATTENDANCE, REASON_LATE, REASON_VERSION,
                               QuizPolicy)

FLAG_COLUMNS = [
    "course_id", "file", "row_no", "email", "problem_id", "score", "submitted", "present", "student_num",
    "time_out", "cutoff", "kept", "reasons",
]


def join_attendance(landed: DataFrame, attendance: DataFrame, with_email: bool = False) -> DataFrame:
    """Each attempt with every attendance row of its course having exactly the
    same email; none gives one row with null attendance fields.

    Attempts without an email match nothing. They are keyed by their own place in
    the file, so that a course's do not all meet in one task. With ``with_email``
    they are left out; the others then stay together by course and email, so that
    sums per student need no further exchange."""
    att = attendance.where(F.col("email").isNotNull()).select(
        F.col("course_id").alias("_course"), F.col("email").alias("_email"),
        F.col("present_text").alias("_present_text"),
        F.col("student_num").alias("student_num"),
        F.col("time_out").alias("time_out"),
    )
    if with_email:
        landed = landed.where(F.col("email").isNotNull())
    key = F.col("email") if with_email else F.coalesce("email", F.concat_ws(":", "file", "row_no"))
    same = (F.col("course_id") == F.col("_course")) & (key == F.col("_email")) & F.col("email").isNotNull()
    return landed.join(att, same, "left").drop("_course", "_email")


def cutoff_column(slot_start: Column, slot_end: Column, time_out: Column, grace: Column) -> Column:
    """Sign-out time on the slot's date, else the slot end; then the grace seconds.
    The sign-out time replaces the slot end even when it is later."""
    base = F.coalesce(at_time_of_day(slot_start, time_out), slot_end)
    return base + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), grace.cast("decimal(18,6)"))


def rule_outcome(late: Column, present: Column, version_ok: Column,
                 enforce_attendance: Column, enforce_version: Column) -> tuple[Column, Column]:
    """``(kept, reasons)`` of one attempt from its rule inputs. Where a slot lies too
    far away to have a date, nothing is late."""
    late = F.coalesce(late, F.lit(False))
    att_reason = F.when(enforce_attendance, F.lit(REASON_ATTENDANCE)).otherwise(
        F.lit(REASON_ATTENDANCE + IGNORED_SUFFIX))
    ver_reason = F.when(enforce_version, F.lit(REASON_VERSION)).otherwise(F.lit(REASON_VERSION + IGNORED_SUFFIX))
    reasons = (
        F.when(late, F.array(F.lit(REASON_LATE)))
        .when(~present & enforce_attendance, F.array(att_reason))
        .otherwise(
            F.array_compact(F.array(F.when(~present, att_reason), F.when(~version_ok, ver_reason)))
        )
    )
    kept = ~late & (present | ~enforce_attendance) & (version_ok | ~enforce_version)
    return kept, reasons


def flag_attempts(landed: DataFrame, attendance: DataFrame, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    """Landed rows (all columns kept) joined to attendance, with ``present``,
    ``cutoff``, ``kept`` and ``reasons``."""
    joined = join_attendance(landed, attendance)
    present = is_present("_present_text")
    cutoff = cutoff_column(F.col("slot_start"), F.col("slot_end"), F.col("time_out"), F.lit(policy.grace_seconds))
    flagged = joined.withColumn("present", present).withColumn("cutoff", cutoff)
    kept, reasons = rule_outcome(
        late=F.col("submitted") > F.col("cutoff"),
        present=F.col("present"),
        version_ok=version_matches("student_num", "version", policy),
        enforce_attendance=F.lit(policy.enforce_attendance),
        enforce_version=F.lit(policy.enforce_version),
    )
    return flagged.withColumn("kept", kept).withColumn("reasons", reasons).drop("_present_text")


def attempt_rule_flags(flagged: DataFrame) -> DataFrame:
    return flagged.select(*FLAG_COLUMNS)

