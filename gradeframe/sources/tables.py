"""Landed course-tool exports, read with declared schemas.

Every export kind lands as one Parquet dataset (optionally partitioned by
``course_id``). Reading with a declared schema means a drifted file fails
loudly instead of silently changing a column's type, and lets the scan prune
columns and push filters down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "gradebook": _schema(
        ("course_id", S), ("row_no", L), ("student", S), ("user_id", S), ("login", S),
        ("sis_login", S), ("student_num", L), ("section", S), ("cells", T.ArrayType(S)),
    ),
    "gradebook_columns": _schema(("course_id", S), ("position", I), ("header", S)),
    "roster": _schema(
        ("course_id", S), ("row_no", L), ("login", S), ("email", S), ("student_num", L), ("group_name", S),
    ),
    "timetable": _schema(("course_id", S), ("row_no", L), ("section", S), ("day_text", S), ("time_text", S)),
    "attendance": _schema(
        ("course_id", S), ("sheet", S), ("row_no", L), ("email", S), ("login", S), ("student_num", L),
        ("practical", S), ("present_text", S), ("time_out", S), ("comments", S),
    ),
    "quiz_submissions": _schema(
        ("course_id", S), ("file", S), ("row_no", L), ("student", S), ("email", S), ("problem_id", L),
        ("title", S), ("assignment_title", S), ("pct", S), ("submitted_text", S), ("solution", S),
    ),
    "problem_reports": _schema(
        ("course_id", S), ("file", S), ("row_no", L), ("student", S), ("email", S), ("problem_id", L),
        ("title", S), ("pct", S),
    ),
    "total_reports": _schema(
        ("course_id", S), ("file", S), ("row_no", L), ("student", S), ("sid", S), ("login", S), ("email", S),
        ("total_score", D), ("max_points", D), ("status", S),
    ),
    "export_files": _schema(
        ("course_id", S), ("file", S), ("headers", T.ArrayType(S)), ("assignment_id", S),
        ("uploaded_at", T.TimestampNTZType()),
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class CourseTables:
    """The course-tool exports of one term, as lazily read DataFrames."""

    gradebook: DataFrame
    gradebook_columns: DataFrame
    roster: DataFrame
    timetable: DataFrame
    attendance: DataFrame
    quiz_submissions: DataFrame
    problem_reports: DataFrame
    total_reports: DataFrame
    export_files: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "CourseTables":
        return cls(**{name: read_table(spark, root, name) for name in SCHEMAS})
