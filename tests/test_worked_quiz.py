"""The timed-quiz worked example: seven students, two quiz files, 300 s grace."""

import pytest
from pyspark.sql import functions as F

from gradeframe.operators import analytics, rosters
from gradeframe.plans.quiz import QuizPlan
from gradeframe.policy import QuizPolicy

from builders import email, tables, worked_attendance, worked_submissions, worked_tables

GRACE = QuizPolicy(grace_seconds=300)


@pytest.fixture(scope="module")
def plan(spark):
    return QuizPlan(worked_tables(spark), GRACE)


def by_login(rows, key="login", value="points"):
    return {r[key]: r[value] for r in rows}


def test_points(plan):
    points = by_login(plan.grades.collect())
    assert points == {"ann": 7.5, "ben": 6.0, "cam": None, "dee": None, "eli": None, "fay": None}


def test_rule_outcomes(plan):
    flags = {r["row_no"]: (r["kept"], list(r["reasons"])) for r in plan.flags.collect()}
    assert flags[2] == (True, [])  # exactly on the cutoff
    assert flags[3] == (False, ["Submit after deadline"])
    assert flags[4] == (True, [])  # sign-out time plus grace
    assert flags[5] == (False, ["Submit after deadline"])
    assert flags[6] == (False, ["Attendance"])
    assert flags[7] == (False, ["Quiz version mismatch"])
    assert flags[10] == (True, [])  # after the slot but before the sign-out time


def test_seconds_past_due(plan):
    late = {r["row_no"]: r["seconds_past_due"] for r in plan.violations.collect()
            if r["reason"] == "Submit after deadline"}
    assert late == {3: 1.0, 5: 300.0}


def test_divisor_counts_only_valid_problems(plan):
    divisors = {r["file"]: r["divisor"] for r in plan.file_totals.collect()}
    assert divisors == {"2.10.1.xlsx": 2, "1.9.1.xlsx": 1}


def test_ungraded(plan):
    got = sorted((r["email"], r["reasons"]) for r in plan.ungraded.collect())
    assert got == sorted([
        (email("cam"), "Attendance"),
        (email("dee"), "Quiz version mismatch"),
        (email("gus"), "Not in gradebook"),
        (email("eli"), "No submission"),
    ])
    rows = sorted(r["row_no"] for r in plan.ungraded_violations.collect())
    assert rows == [6, 7]


def test_topic_matrix_and_histogram(plan):
    m = {(r["file"], r["email"]): r for r in plan.topic_matrix.collect()}
    ann = m[("2.10.1.xlsx", email("ann"))]
    assert (ann["functions"], ann["loops"], ann["plotting"], ann["total"]) == (None, 1.0, 0.5, 0.75)
    ben = m[("2.10.1.xlsx", email("ben"))]
    assert (ben["loops"], ben["plotting"], ben["total"]) == (0.8, 0.0, 0.4)
    assert m[("1.9.1.xlsx", email("ben"))]["functions"] == 0.6
    assert ann["student_number"] == 1000000010
    hist = {r["bin"]: r["n"] for r in analytics.quiz_score_histogram(plan.file_totals).collect()}
    assert len(hist) == 15 and sum(hist.values()) == 5
    assert {b for b, n in hist.items() if n} == {1, 5, 8, 11, 15}


def test_switches_off(spark):
    off = QuizPlan(worked_tables(spark), GRACE.with_(enforce_attendance=False, enforce_version=False))
    points = by_login(off.grades.collect())
    assert points["cam"] == 5.0 and points["dee"] == 5.0
    reasons = {r["row_no"]: r["reason"] for r in off.violations.collect() if r["row_no"] in (6, 7)}
    assert reasons == {6: "Attendance (ignored)", 7: "Quiz version mismatch (ignored)"}


def test_invites_and_sheets(plan):
    inv = {r["slot"]: r["emails"] for r in rosters.quiz_invites(plan.assigned).collect()}
    assert inv == {"2.10": ", ".join(email(x) for x in ("ann", "ben", "cam")),
                   "2.9": ", ".join(email(x) for x in ("dee", "eli"))}
    missing = [r["login"] for r in rosters.invite_missing_emails(plan.assigned).collect()]
    assert missing == ["fay"]
    sheets = {}
    for r in rosters.attendance_sheets(plan.class_rows).orderBy("row_no").collect():
        sheets.setdefault(r["sheet"], []).append(r["login"])
    assert sheets == {"PRA0101": ["ann", "cam", "fay"], "PRA0102": ["ben"], "PRA0103": ["dee", "eli"]}


def test_import_layout(plan):
    rows = plan.import_rows.orderBy("line").collect()
    assert [r["row_no"] for r in rows[:2]] == [0, 1]
    assert rows[1]["meta_text"] == "10.00" and rows[1]["student"] == "    Points Possible"
    assert [r["line"] for r in rows] == list(range(1, len(rows) + 1))


def test_deterministic_under_repartitioning(spark, plan):
    t = worked_tables(spark)
    t.quiz_submissions = t.quiz_submissions.repartition(5, F.rand(7))
    t.attendance = t.attendance.repartition(3)
    again = QuizPlan(t, GRACE)
    assert sorted(map(tuple, again.grades.collect())) == sorted(map(tuple, plan.grades.collect()))


def test_slot_beyond_the_calendar_is_never_late(spark):
    far = "99999999999.10.1.xlsx"
    row = {**worked_submissions()[0], "file": far, "submitted_text": "2022-10-11 10:10:00 EDT"}
    flags = QuizPlan(tables(spark, quiz_submissions=[row], attendance=worked_attendance())).flags.collect()
    assert [(r["file"], r["kept"], r["reasons"]) for r in flags] == [(far, True, [])]
