"""Named jobs: each reads the landed tables under ``data_dir`` and returns one
result DataFrame. They are the entry points a scheduler or notebook calls;
the logic lives in ``gradeframe.operators`` and ``gradeframe.plans``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeframe.operators import (analytics, audit, equating, gradebook, history, identity, items, landing, leaks,
                                  quality, reports, rosters, similarity, whatif)
from gradeframe.plans.quiz import QuizPlan
from gradeframe.plans.runs import gradebook_imports_run
from gradeframe.policy import DEFAULT_POLICY, QuizPolicy
from gradeframe.session import checkpoint_root
from gradeframe.sinks.writers import read_import_records
from gradeframe.sources.tables import CourseTables


def plan(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> QuizPlan:
    return QuizPlan(CourseTables.load(spark, data_dir), policy)


# ---------------------------------------------------------------- timed-quiz grading

def land_quiz_attempts(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).landed


def quiz_file_quarantine(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).quarantine


def submission_index(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).submission_index


def attempt_rule_flags(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).flags


def best_attempts(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).best_attempts


def file_totals(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).file_totals


def best_totals(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).best_totals


def gradebook_assignments(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).assignments


def resolve_upload_targets(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).upload_targets


def grade_quiz(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).grades


def gradebook_import_rows(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).import_rows


def quiz_violations(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).violations


def quiz_ungraded(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).ungraded


def quiz_ungraded_violations(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).ungraded_violations


def quiz_grade_history(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return history.quiz_grade_history(p.grades, p.destinations, p.file_totals, p.t.export_files)


# ---------------------------------------------------------------- quiz analytics

def quiz_item_analysis(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return items.quiz_item_analysis(plan(spark, data_dir, policy).best_attempts)


def slot_leak_trend(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return leaks.slot_leak_trend(plan(spark, data_dir, policy).flagged)


def equated_totals(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return equating.equated_totals(p.best_attempts, p.file_totals, p.best_totals)


def similar_solutions(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return similarity.similar_solutions(plan(spark, data_dir, policy).t.quiz_submissions)


def problem_topics(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).problem_topics


def quiz_topic_matrix(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).topic_matrix


def quiz_score_histogram(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return analytics.quiz_score_histogram(plan(spark, data_dir, policy).file_totals)


def quiz_file_stats(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return analytics.quiz_file_stats(p.landed, p.flagged)


def course_quiz_summary(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return analytics.course_quiz_summary(p.grades, p.ungraded)


def late_submission_profile(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return analytics.late_submission_profile(plan(spark, data_dir, policy).violations)


def version_mismatch_by_version(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return analytics.version_mismatch_by_version(plan(spark, data_dir, policy).flagged)


def problem_difficulty(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return analytics.problem_difficulty(plan(spark, data_dir, policy).best_attempts)


def early_submissions(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return analytics.early_submissions(plan(spark, data_dir, policy).landed)


def score_percentiles_by_course(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return analytics.score_percentiles_by_course(plan(spark, data_dir, policy).grades)


def course_top_scorers(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return analytics.course_top_scorers(plan(spark, data_dir, policy).best_totals)


def ungraded_reason_counts(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return audit.ungraded_reason_counts(plan(spark, data_dir, policy).ungraded)


def topic_performance_by_course(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return analytics.topic_performance_by_course(p.topic_matrix, p.policy)


def import_overwrite_preview(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return gradebook.import_overwrite_preview(plan(spark, data_dir, policy).posted)


def late_uploads(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return analytics.late_uploads(p.t.export_files, p.landed)


def approx_distinct_submitters(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return analytics.approx_distinct_submitters(plan(spark, data_dir, policy).t.quiz_submissions)


def approx_total_quantiles(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return analytics.approx_total_quantiles(plan(spark, data_dir, policy).file_totals)


def policy_what_if(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return whatif.policy_what_if(p.landed_rows, p.t.attendance, policy=p.policy)


def vanished_problems(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return analytics.vanished_problems(p.landed, p.best_attempts)


def retake_improvement(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return analytics.retake_improvement(p.file_totals, p.landed)


def attempts_per_window(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return analytics.attempts_per_window(plan(spark, data_dir, policy).landed)


def student_course_load(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return analytics.student_course_load(p.enrolled, p.submission_index)


# ---------------------------------------------------------------- quiz preparation

def class_list(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).class_rows


def timetable_slots(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).slots


def student_slots(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).assigned


def invite_missing_emails(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return rosters.invite_missing_emails(plan(spark, data_dir, policy).assigned)


def quiz_invites(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return rosters.quiz_invites(plan(spark, data_dir, policy).assigned)


def attendance_sheets(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return rosters.attendance_sheets(plan(spark, data_dir, policy).class_rows)


def students_without_practical(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return rosters.students_without_practical(plan(spark, data_dir, policy).t.gradebook)


def unscheduled_practicals(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return rosters.unscheduled_practicals(p.class_rows, p.slots)


def shared_slot_sections(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return rosters.shared_slot_sections(p.slots, p.assigned)


def wrong_slot_submissions(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return rosters.wrong_slot_submissions(p.landed, p.assigned)


# ---------------------------------------------------------------- data quality

def roster_quality(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return quality.roster_quality(plan(spark, data_dir, policy).t.roster)


def gradebook_roster_reconciliation(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    t = plan(spark, data_dir, policy).t
    return quality.gradebook_roster_reconciliation(t.gradebook, t.roster)


def attendance_unmatched(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    t = plan(spark, data_dir, policy).t
    return quality.attendance_unmatched(t.attendance, t.roster)


def email_case_conflicts(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    t = plan(spark, data_dir, policy).t
    return quality.email_case_conflicts(t.roster, t.attendance, t.quiz_submissions)


def duplicate_attempt_rows(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return quality.duplicate_attempt_rows(plan(spark, data_dir, policy).t.quiz_submissions)


def total_report_anomalies(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return quality.total_report_anomalies(plan(spark, data_dir, policy).t.total_reports)


def points_possible_check(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return quality.points_possible_check(plan(spark, data_dir, policy).assignments)


def percent_mode_differences(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    t = plan(spark, data_dir, policy).t
    return quality.percent_mode_differences(t.quiz_submissions, t.problem_reports)


def student_identity_clusters(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    t = plan(spark, data_dir, policy).t
    return identity.student_identity_clusters(t.gradebook, t.roster, t.attendance)


def land_attendance(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return landing.land_attendance(plan(spark, data_dir, policy).t.attendance)


# ---------------------------------------------------------------- single-assignment exports

def classify_exports(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    t = plan(spark, data_dir, policy).t
    return landing.classify_exports(t.export_files, t.quiz_submissions, t.problem_reports, t.total_reports)


def report_file_quarantine(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    t = plan(spark, data_dir, policy).t
    return landing.report_file_quarantine(t.problem_reports, t.total_reports)


def land_report_exports(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    t = plan(spark, data_dir, policy).t
    return landing.land_report_exports(t.problem_reports, t.total_reports)


def problem_report_matrix(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    t = plan(spark, data_dir, policy).t
    return reports.problem_report_matrix(t.problem_reports, t.total_reports)


def grade_problem_reports(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).problem_grades


def grade_total_reports(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return plan(spark, data_dir, policy).total_grades


def merge_report_grades(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return reports.merge_report_grades(p.problem_grades, p.total_grades, p.t.export_files)


def attendance_rate_by_section(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    return analytics.attendance_rate_by_section(plan(spark, data_dir, policy).t.attendance)


def quiz_invite_text(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return rosters.quiz_invite_text(p.enrolled, p.slots)


def quiz_slot_clashes(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return rosters.quiz_slot_clashes(p.t.gradebook, p.assigned, p.slots)


def report_grades_by_roster_email(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    p = plan(spark, data_dir, policy)
    return reports.report_grades_by_roster_email(p.t.problem_reports, p.t.total_reports, p.upload_targets, p.assignments,
                                                 p.t.gradebook, p.t.roster)


def quiz_feedback(spark: SparkSession, data_dir: str, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    """Grades, scores, attempts and reasons all derive from the flagged attempts, which
    are therefore written once, to a new folder among the checkpoints."""
    p = plan(spark, data_dir, policy)
    stored = f"{checkpoint_root(spark)}/feedback-{uuid.uuid4().hex}"
    p.flagged.select("course_id", "file", "row_no", "email", "problem_id", "score", "kept", "reasons").write.parquet(stored)
    p.flagged = spark.read.parquet(stored)
    return audit.quiz_feedback(p.grades, p.flagged, p.best_attempts, p.best_totals)


def gradebook_import_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The records of all import files, written to ``out_dir`` (by default a new folder
    among the checkpoints) and read back."""
    paths = gradebook_imports_run(spark, data_dir, out_dir or f"{checkpoint_root(spark)}/imports-{uuid.uuid4().hex}")
    quiz, report = (read_import_records(spark, path).select("course_id", F.lit(source).alias("source"), "header", "line", *[
        "student", "user_id", "login", "sis_login", "section", "label", "points"]) for source, path in paths.items())
    return quiz.unionByName(report)
