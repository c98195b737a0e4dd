"""Run parameters of the timed-quiz grading rules.

A ``QuizPolicy`` is a frozen value passed to every quiz operator, so one job can
evaluate several policies side by side (see ``operators.whatif``).
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json


# Canonical quiz topics, in the order they are tried against a problem title.
DEFAULT_TOPICS = ("Functions", "Conditional", "Debugging", "Loops", "Indexing", "Plotting")

# Quiz version -> last digits of the student number that may sit that version.
DEFAULT_VERSION_DIGITS = {"1": (0, 1, 2, 3), "2": (4, 5, 6), "3": (7, 8, 9)}

# Quiz week anchor: day d of an export name starts at anchor + d days (a Sunday).
DEFAULT_ANCHOR = dt.datetime(2022, 10, 9)

# Day numbers that are moved to another day offset (day 1 means the following Monday).
DEFAULT_DAY_SHIFTS = {1: 8}

# Rule reasons, in rule order.
REASON_LATE = "Submit after deadline"
REASON_ATTENDANCE = "Attendance"
REASON_VERSION = "Quiz version mismatch"
IGNORED_SUFFIX = " (ignored)"
RULE_ORDER = (REASON_LATE, REASON_ATTENDANCE, REASON_VERSION)


@dataclasses.dataclass(frozen=True)
class QuizPolicy:
    """Deadline, attendance and quiz-version rule settings."""

    grace_seconds: float = 0.0
    enforce_attendance: bool = True
    enforce_version: bool = True
    slot_minutes: int = 60
    anchor: dt.datetime = DEFAULT_ANCHOR
    day_shifts: tuple = tuple(sorted(DEFAULT_DAY_SHIFTS.items()))
    version_digits: tuple = tuple(sorted((k, tuple(v)) for k, v in DEFAULT_VERSION_DIGITS.items()))
    topics: tuple = DEFAULT_TOPICS

    def with_(self, **changes) -> "QuizPolicy":
        return dataclasses.replace(self, **changes)

    def to_json(self) -> str:
        """Parameters as JSON, recorded next to every output for provenance."""
        return json.dumps(
            {
                "grace_seconds": self.grace_seconds,
                "enforce_attendance": self.enforce_attendance,
                "enforce_version": self.enforce_version,
                "slot_minutes": self.slot_minutes,
                "anchor": self.anchor.isoformat(),
                "day_shifts": {str(k): v for k, v in self.day_shifts},
                "version_digits": {k: list(v) for k, v in self.version_digits},
                "topics": list(self.topics),
            },
            sort_keys=True,
        )


DEFAULT_POLICY = QuizPolicy()
