"""Small in-memory course tables for worked examples.

All names, emails and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gradeframe.sources.tables import SCHEMAS, CourseTables


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **given: list[dict]) -> CourseTables:
    return CourseTables(**{name: table(spark, name, given.get(name, [])) for name in SCHEMAS})


COURSE = "CRS101"
QUIZ_HEADER = "Quiz 1.5 (100001)"

# login, in gradebook, in roster, student number, practical, presence mark, sign-out time
PEOPLE = [
    ("ann", True, True, 1000000010, "PRA0101", "Y", None),
    ("ben", True, True, 1000000011, "PRA0102", "1", "10:30:00"),
    ("cam", True, True, 1000000012, "PRA0101", None, None),
    ("dee", True, True, 1000000015, "PRA0103", "yes", None),
    ("eli", True, True, 1000000013, "PRA0103", "y", None),
    ("fay", True, False, 1000000014, "PRA0101", None, None),
    ("gus", False, True, 1000000023, "PRA0101", "y", None),
]


def email(login: str) -> str:
    return f"{login}@example.edu"


def worked_gradebook() -> list[dict]:
    rows = [
        {"course_id": COURSE, "row_no": 0, "cells": ["Manual Posting"]},
        {"course_id": COURSE, "row_no": 1, "student": "    Points Possible", "cells": ["10.00"]},
    ]
    n = 2
    for login, in_gb, _, num, prac, _, _ in PEOPLE:
        if in_gb:
            rows.append({
                "course_id": COURSE, "row_no": n, "student": f"{login.title()}, Example", "user_id": str(n),
                "login": login, "sis_login": login, "student_num": num,
                "section": f"CRS101-F-LEC0101-20229 and CRS101-F-{prac}-20229", "cells": [""],
            })
            n += 1
    return rows


def worked_roster() -> list[dict]:
    return [{"course_id": COURSE, "row_no": i, "login": login, "email": email(login), "student_num": num}
            for i, (login, _, in_ro, num, _, _, _) in enumerate(PEOPLE) if in_ro]


def worked_attendance() -> list[dict]:
    return [{"course_id": COURSE, "sheet": prac, "row_no": i, "email": email(login), "login": login,
             "student_num": num, "practical": prac, "present_text": mark, "time_out": out}
            for i, (login, _, in_ro, num, prac, mark, out) in enumerate(PEOPLE) if in_ro]


# file, login, problem id, title, percent, submitted
ATTEMPTS = [
    ("2.10.1.xlsx", "ann", 1, "Loops A", "50%", "2022-10-11 10:10:00 EDT"),
    ("2.10.1.xlsx", "ann", 1, "Loops A", "100%", "2022-10-11 10:20:00 EDT"),
    ("2.10.1.xlsx", "ann", 2, "Plotting A", "50%", "2022-10-11 11:05:00 EDT"),
    ("2.10.1.xlsx", "ann", 3, "Indexing A", "100%", "2022-10-11 11:05:01 EDT"),
    ("2.10.1.xlsx", "ben", 1, "Loops A", "80%", "2022-10-11 10:35:00 EDT"),
    ("2.10.1.xlsx", "ben", 2, "Plotting A", "100%", "2022-10-11 10:40:00 EDT"),
    ("2.10.1.xlsx", "cam", 1, "Loops A", "100%", "2022-10-11 10:15:00 EDT"),
    ("2.10.1.xlsx", "dee", 1, "Loops A", "100%", "2022-10-11 10:15:00 EDT"),
    ("2.10.1.xlsx", "gus", 2, "Plotting A", "100%", "2022-10-11 10:15:00 EDT"),
    ("1.9.1.xlsx", "ann", 4, "Functions B", "25%", "2022-10-17 09:10:00 EDT"),
    ("1.9.1.xlsx", "ben", 4, "Functions B", "60%", "2022-10-17 10:20:00 EDT"),
]


def worked_submissions() -> list[dict]:
    out = []
    for i, (file, login, pid, title, pct, ts) in enumerate(ATTEMPTS):
        out.append({"course_id": COURSE, "file": file, "row_no": i, "student": login.title(), "email": email(login),
                    "problem_id": pid, "title": title, "assignment_title": "Quiz", "pct": pct,
                    "submitted_text": ts})
    return out


def worked_exports() -> list[dict]:
    headers = ["Student Name", "Student Email", "Problem ID", "Problem Title", "Assignment Title", "% Score",
               "Submitted Time"]
    return [{"course_id": COURSE, "file": f, "headers": headers, "assignment_id": "100001",
             "uploaded_at": dt.datetime(2022, 10, 20, 9, 0)} for f in ("2.10.1.xlsx", "1.9.1.xlsx")]


def worked_tables(spark: SparkSession) -> CourseTables:
    return tables(
        spark,
        gradebook=worked_gradebook(),
        gradebook_columns=[{"course_id": COURSE, "position": 0, "header": QUIZ_HEADER}],
        roster=worked_roster(),
        attendance=worked_attendance(),
        quiz_submissions=worked_submissions(),
        export_files=worked_exports(),
        timetable=[
            {"course_id": COURSE, "row_no": 0, "section": "PRA0101 Lab", "day_text": "2 Tue", "time_text": "10:00 AM"},
            {"course_id": COURSE, "row_no": 1, "section": "PRA0102 Lab", "day_text": "2 Tue", "time_text": "10:30 AM"},
            {"course_id": COURSE, "row_no": 2, "section": "PRA0103 Lab", "day_text": "2 Tue", "time_text": "9:00 AM"},
        ],
    )
