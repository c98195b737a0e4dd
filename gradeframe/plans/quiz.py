"""The timed-quiz grading plan, composed once per set of tables and policy.

Each stage is built lazily and memoised on the plan object, so the grades, the
audit tables and the analytics of one run share the same logical subplans (and
Spark reuses identical exchanges within one query).

Building a plan runs nothing. A run that writes several outputs stores the
flagged attempts, from which all of them derive, and sets ``flagged`` to the
stored table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from gradeframe.operators import analytics, audit, gradebook, landing, reports, rosters, rules, scoring
from gradeframe.policy import DEFAULT_POLICY, QuizPolicy
from gradeframe.sources.tables import CourseTables


class QuizPlan:
    def __init__(self, tables: CourseTables, policy: QuizPolicy = DEFAULT_POLICY):
        self.t = tables
        self.policy = policy

    # ---------------------------------------------------------------- landing
    @cached_property
    def landed_rows(self) -> DataFrame:
        return landing.land_quiz_rows(self.t.quiz_submissions, self.policy)

    @cached_property
    def landed(self) -> DataFrame:
        return self.landed_rows.select(*landing.LANDED_COLUMNS)

    @cached_property
    def rejected_files(self) -> DataFrame:
        return landing.rejected_quiz_files(self.t.quiz_submissions)

    @cached_property
    def quarantine(self) -> DataFrame:
        return landing.quiz_file_quarantine(self.t.quiz_submissions)

    @cached_property
    def submission_index(self) -> DataFrame:
        return landing.submission_index(self.t.quiz_submissions)

    # ---------------------------------------------------------------- rules and scoring
    @cached_property
    def flagged(self) -> DataFrame:
        return rules.flag_attempts(self.landed_rows, self.t.attendance, self.policy)

    @cached_property
    def flags(self) -> DataFrame:
        return rules.attempt_rule_flags(self.flagged)

    @cached_property
    def best_attempts(self) -> DataFrame:
        return scoring.best_attempts(self.flagged)

    @cached_property
    def file_totals(self) -> DataFrame:
        return scoring.file_totals(self.best_attempts)

    @cached_property
    def best_totals(self) -> DataFrame:
        return scoring.best_totals(self.file_totals)

    # ---------------------------------------------------------------- gradebook
    @cached_property
    def assignments(self) -> DataFrame:
        return gradebook.gradebook_assignments(self.t.gradebook, self.t.gradebook_columns)

    @cached_property
    def upload_targets(self) -> DataFrame:
        return gradebook.resolve_upload_targets(self.t.export_files, self.assignments)

    @cached_property
    def destinations(self) -> DataFrame:
        return gradebook.course_destinations(self.upload_targets, self.t.quiz_submissions, self.t.gradebook)

    @cached_property
    def enrolled(self) -> DataFrame:
        return gradebook.enrolled_students(self.t.gradebook, self.t.roster)

    @cached_property
    def posted(self) -> DataFrame:
        return gradebook.post_quiz_grades(self.enrolled, self.destinations, self.best_totals)

    @cached_property
    def grades(self) -> DataFrame:
        return gradebook.grade_quiz(self.posted)

    @cached_property
    def import_rows(self) -> DataFrame:
        return gradebook.gradebook_import_rows(self.posted, self.destinations, self.t.gradebook)

    # ---------------------------------------------------------------- audit
    @cached_property
    def violations(self) -> DataFrame:
        return audit.quiz_violations(self.flagged)

    @cached_property
    def ungraded(self) -> DataFrame:
        return audit.quiz_ungraded(self.t.quiz_submissions, self.rejected_files, self.violations, self.posted,
                                   self.destinations)

    @cached_property
    def ungraded_violations(self) -> DataFrame:
        return audit.quiz_ungraded_violations(self.violations, self.ungraded)

    # ---------------------------------------------------------------- analytics
    @cached_property
    def problem_topics(self) -> DataFrame:
        return analytics.problem_topics(self.flagged, self.policy)

    @cached_property
    def topic_matrix(self) -> DataFrame:
        return analytics.quiz_topic_matrix(self.best_attempts, self.problem_topics, self.file_totals, self.t.roster,
                                           self.policy)

    # ---------------------------------------------------------------- preparation
    @cached_property
    def class_rows(self) -> DataFrame:
        return gradebook.class_list(self.t.gradebook, self.t.roster)

    @cached_property
    def slots(self) -> DataFrame:
        return rosters.timetable_slots(self.t.timetable)

    @cached_property
    def assigned(self) -> DataFrame:
        return rosters.student_slots(self.class_rows, self.slots)

    # ---------------------------------------------------------------- single-assignment reports
    @cached_property
    def problem_grades(self) -> DataFrame:
        return reports.grade_problem_reports(self.t.problem_reports, self.t.total_reports, self.upload_targets,
                                             self.assignments, self.class_rows)

    @cached_property
    def total_grades(self) -> DataFrame:
        return reports.grade_total_reports(self.t.problem_reports, self.t.total_reports, self.upload_targets,
                                           self.assignments, self.t.gradebook)
