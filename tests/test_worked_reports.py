"""Single-assignment reports worked out by hand: upload targets, rejected files,
points per student, and which upload is current.

All names, emails and scores are made up for the tests.
"""

import datetime as dt

import pytest

from gradeframe.operators import gradebook, landing, reports
from builders import tables

LAB1, LAB2 = "Lab 1 (100001)", "Lab 2 (100002)"


def day(n):
    return dt.datetime(2022, 10, n)


def problem_rows(file, *rows):
    return [{"course_id": "C1", "file": file, "row_no": n, "email": email, "problem_id": problem, "pct": pct}
            for n, (email, problem, pct) in enumerate(rows)]


def total_rows(file, *rows):
    return [{"course_id": "C1", "file": file, "row_no": n, "login": login, "total_score": total, "max_points": most}
            for n, (login, total, most) in enumerate(rows)]


@pytest.fixture(scope="module")
def course(spark):
    students = [{"course_id": "C1", "row_no": n, "login": login, "cells": ["", "", ""]}
                for n, login in enumerate(["ann", "ben", "cam", "dee"], start=2)]
    uploads = [("p1.csv", "100001", 10), ("p1.csv", "100001", 14), ("p2.csv", "(100002)", 10), ("p3.csv", "10000", 10),
               ("p4.csv", None, 10), ("t1.csv", "100001", 12), ("t2.csv", "100001", 20), ("t3.csv", "100002", 10),
               ("t4.csv", "100002", 10)]
    return tables(
        spark,
        gradebook=[{"course_id": "C1", "row_no": 0, "cells": ["Manual Posting", "", ""]},
                   {"course_id": "C1", "row_no": 1, "cells": ["10.00", "4", ""]}, *students],
        gradebook_columns=[{"course_id": "C1", "position": n, "header": h} for n, h in enumerate([LAB1, LAB2, "Notes"])],
        roster=[{"course_id": "C1", "row_no": n, "login": login, "email": f"{login}@example.edu"}
                for n, login in enumerate(["ann", "ben", "dee"])],
        export_files=[{"course_id": "C1", "file": f, "assignment_id": i, "uploaded_at": day(n)} for f, i, n in uploads],
        problem_reports=[
            # three problems, one of them only tried by someone without an email
            *problem_rows("p1.csv", ("ann@example.edu", 1, "50%"), ("ann@example.edu", 2, "100%"),
                          ("ben@example.edu", 1, "75%"), ("BEN@example.edu", 2, "100%"), (None, 3, "10%")),
            *problem_rows("p2.csv", (None, 1, "100%"), (None, 1, "50%")),
            *problem_rows("p3.csv", ("ann@example.edu", 1, "100%")),
            *problem_rows("p4.csv", ("ann@example.edu", 1, "n/a"), ("ann@example.edu", 1, "50%")),
        ],
        total_reports=[
            *total_rows("t1.csv", ("ann", 4.0, 8.0), ("ben", 12.0, 10.0), ("CAM", 9.0, 10.0), (None, 1.0, 10.0),
                        (None, 2.0, 10.0)),
            *total_rows("t2.csv", ("ann", 4.0, 8.0), ("ann", 5.0, 8.0)),
            *total_rows("t3.csv", ("ann", 3.0, 0.0), ("ben", -3.0, 0.0), ("cam", 0.0, 0.0), ("dee", None, 5.0)),
            *total_rows("t4.csv", ("ann", -1.0, 4.0), ("ben", 1.0, 4.0)),
        ],
    )


@pytest.fixture(scope="module")
def graded(course):
    assignments = gradebook.gradebook_assignments(course.gradebook, course.gradebook_columns)
    targets = gradebook.resolve_upload_targets(course.export_files, assignments)
    exports = (course.problem_reports, course.total_reports, targets, assignments)
    return (targets, reports.grade_problem_reports(*exports, gradebook.class_list(course.gradebook, course.roster)),
            reports.grade_total_reports(*exports, course.gradebook))


def test_upload_targets_need_the_exact_id(graded):
    found = {r["file"]: (r.target_id, r.header, r.position, r.status) for r in graded[0].collect()}
    assert found["p1.csv"] == ("100001", LAB1, 0, "ok")
    assert found["p2.csv"] == ("100002", LAB2, 1, "ok")
    assert found["p3.csv"] == ("10000", None, None, "unknown assignment")
    assert found["p4.csv"] == (None, None, None, "no target")
    assert len(found) == 8


def test_rejected_report_files(course):
    found = landing.report_file_quarantine(course.problem_reports, course.total_reports)
    assert sorted((r["file"], r.source, r.reason) for r in found.collect()) == [
        ("p2.csv", "problem_reports", "repeated problem"), ("p4.csv", "problem_reports", "bad score"),
        ("t2.csv", "total_reports", "repeated login")]


def test_points_of_problem_reports(graded):
    found = {(r["file"], r.login): r.points for r in graded[1].collect()}
    assert found == {("p1.csv", "ann"): pytest.approx(5.0), ("p1.csv", "ben"): pytest.approx(2.5),
                     ("p1.csv", "cam"): None, ("p1.csv", "dee"): None}


def test_points_of_total_reports(graded):
    found = {(r["file"], r.login): r.points for r in graded[2].collect()}
    assert found == {
        ("t1.csv", "ann"): 5.0, ("t1.csv", "ben"): 10.0, ("t1.csv", "cam"): None, ("t1.csv", "dee"): None,
        ("t3.csv", "ann"): 4.0, ("t3.csv", "ben"): 0.0, ("t3.csv", "cam"): None, ("t3.csv", "dee"): None,
        ("t4.csv", "ann"): 0.0, ("t4.csv", "ben"): 1.0, ("t4.csv", "cam"): None, ("t4.csv", "dee"): None}


def test_the_latest_upload_is_current(course, graded):
    """p1 was uploaded again after t1; t3 and t4 came together, so the greater name wins."""
    found = reports.merge_report_grades(graded[1], graded[2], course.export_files).collect()
    assert {(r.header, r["file"], r.uploaded_at) for r in found} == {(LAB1, "p1.csv", day(14)), (LAB2, "t4.csv", day(10))}
    assert {(r.header, r.login): r.points for r in found if r.login == "ben"} == {
        (LAB1, "ben"): pytest.approx(2.5), (LAB2, "ben"): 1.0}
    assert len(found) == 8
