"""gradeframe: assessment and gradebook analytics on Spark.

Reads course-tool exports (gradebooks, rosters, timetables, attendance sheets,
autograder exports), applies deadline, attendance and quiz-version rules, scores
each student's best eligible attempts, and produces gradebook imports, invite
lists, attendance sheets, audits and analytics for many courses in one job.
"""

from gradeframe.policy import DEFAULT_POLICY, QuizPolicy

__all__ = ["DEFAULT_POLICY", "QuizPolicy"]
