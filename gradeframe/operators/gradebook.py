"""Gradebook templates: assignment catalogue, upload targets, class list, and
posting of scores into gradebook rows.

A gradebook arrives as rows with a ``cells`` array in header-position order.
Rows 0 and 1 of a course are metadata (posting labels, points possible); the
students follow. Identity text is never trimmed or retyped, so the import
written back is what the platform exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeframe.functions import assignment_id, extract_practical, format_id, parse_decimal, strip_parentheses

IDENTITY = ["student", "user_id", "login", "sis_login", "section"]


def cell_at(cells, position) -> F.Column:
    """The cell at a 0-based header position; null when out of range."""
    return F.try_element_at(F.col(cells) if isinstance(cells, str) else cells,
                            (F.col(position) if isinstance(position, str) else position) + F.lit(1))


def metadata_rows(gradebook: DataFrame) -> DataFrame:
    """``(course_id, posting_cells, points_cells)`` from gradebook rows 0 and 1."""
    meta = gradebook.where(F.col("row_no") < 2).select("course_id", "row_no", "cells")
    return meta.groupBy("course_id").agg(
        F.max(F.when(F.col("row_no") == 0, F.col("cells"))).alias("posting_cells"),
        F.max(F.when(F.col("row_no") == 1, F.col("cells"))).alias("points_cells"),
    )


def student_rows(gradebook: DataFrame) -> DataFrame:
    return gradebook.where(F.col("row_no") >= 2)


def gradebook_assignments(gradebook: DataFrame, gradebook_columns: DataFrame) -> DataFrame:
    """Every assignment column (header with a ``(dddddd)`` id) with its posting
    label and points possible."""
    cols = gradebook_columns.select("course_id", "position", "header",
                                    assignment_id("header").alias("assignment_id")).where(
        F.col("assignment_id").isNotNull())
    return (
        cols.join(metadata_rows(gradebook), "course_id", "left")
        .select(
            "course_id", "position", "header", "assignment_id",
            cell_at("posting_cells", "position").alias("posting"),
            cell_at("points_cells", "position").alias("points_text"),
        )
        .withColumn("points_possible", parse_decimal("points_text"))
    )


def resolve_upload_targets(export_files: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each uploaded file matched to the gradebook column its assignment id names
    (exact id, with or without one pair of parentheses)."""
    files = (
        export_files.groupBy("course_id", "file").agg(F.min("assignment_id").alias("assignment_id"))
        .withColumn("target_id", strip_parentheses("assignment_id"))
    )
    targets = assignments.groupBy("course_id", F.col("assignment_id").alias("target_id")).agg(
        F.min_by("header", "position").alias("header"), F.min("position").alias("position")
    )
    status = (
        F.when(F.col("assignment_id").isNull(), F.lit("no target"))
        .when(F.col("position").isNull(), F.lit("unknown assignment"))
        .otherwise(F.lit("ok"))
    )
    return files.join(targets, ["course_id", "target_id"], "left").select(
        "course_id", "file", "target_id", "header", "position", status.alias("status")
    )


def enrolled_students(gradebook: DataFrame, roster: DataFrame) -> DataFrame:
    """Gradebook students (row_no >= 2), each with every roster row of the course
    having exactly the same login; no match keeps the student with null email. ``roster_row``
    is the roster row that gave the email."""
    ro = roster.where(F.col("login").isNotNull()).select(
        "course_id", "login", "email", F.col("row_no").alias("roster_row"))
    return student_rows(gradebook).join(ro, ["course_id", "login"], "left")


def class_list(gradebook: DataFrame, roster: DataFrame) -> DataFrame:
    """Students with roster email, printable student number and practical section."""
    return enrolled_students(gradebook, roster).select(
        "course_id", "row_no", "email", "login",
        format_id("student_num").alias("student_num_text"),
        extract_practical("section").alias("practical"),
    )


def course_destinations(targets: DataFrame, quiz_files: DataFrame, gradebook: DataFrame) -> DataFrame:
    """Per course, the gradebook column that receives quiz grades: the
    smallest-position 'ok' target among the course's quiz export files, with its
    points possible read from gradebook row 1."""
    dest = (
        targets.where(F.col("status") == "ok")
        .join(quiz_files.select("course_id", "file").distinct(), ["course_id", "file"], "left_semi")
        .groupBy("course_id")
        .agg(F.min_by("header", "position").alias("header"), F.min("position").alias("position"))
    )
    return dest.join(metadata_rows(gradebook), "course_id", "left").select(
        "course_id", "header", "position",
        cell_at("posting_cells", "position").alias("posting_text"),
        cell_at("points_cells", "position").alias("points_text"),
        parse_decimal(cell_at("points_cells", "position")).alias("points_possible"),
    )


def post_quiz_grades(enrolled: DataFrame, destinations: DataFrame, totals: DataFrame) -> DataFrame:
    """Gradebook rows with the quiz points of their roster email; keeps the
    destination position and the old cell for previews."""
    best = totals.select("course_id", "email", "best_total")
    return (
        enrolled.join(destinations.select("course_id", "header", "position", "points_possible"), "course_id")
        .join(best, ["course_id", "email"], "left")
        .select(
            "course_id", "row_no", *IDENTITY, "header", "email",
            (F.col("best_total") * F.col("points_possible")).alias("points"),
            "position", cell_at("cells", "position").alias("old_text"),
        )
    )


GRADE_COLUMNS = ["course_id", "row_no", *IDENTITY, "header", "email", "points"]


def grade_quiz(posted: DataFrame) -> DataFrame:
    return posted.select(*GRADE_COLUMNS)


def gradebook_import_rows(posted: DataFrame, destinations: DataFrame, gradebook: DataFrame) -> DataFrame:
    """The import layout: metadata rows 0 and 1 on top (with their cell at the
    destination column), then the graded students in template order.

    ``line`` is a per-course row number; a course's import is bounded by its
    enrollment, so the ranking window never spans more than one course."""
    meta = (
        gradebook.where(F.col("row_no") < 2)
        .join(destinations.select("course_id", "header", "position"), "course_id")
        .select("course_id", "row_no", *IDENTITY, "header",
                F.lit(None).cast("string").alias("email"),
                cell_at("cells", "position").alias("meta_text"),
                F.lit(None).cast("double").alias("points"))
    )
    students = posted.select("course_id", "row_no", *IDENTITY, "header", "email",
                             F.lit(None).cast("string").alias("meta_text"), "points")
    w = Window.partitionBy("course_id").orderBy(F.col("row_no"), F.col("email").asc_nulls_first())
    return meta.unionByName(students).select(
        "course_id", F.row_number().over(w).cast("long").alias("line"), "row_no", *IDENTITY, "header",
        "meta_text", "points",
    )


def import_overwrite_preview(posted: DataFrame) -> DataFrame:
    """Which gradebook cells the quiz grades would fill, change or clear."""
    old_value = parse_decimal("old_text")
    pts = F.col("points")
    status = (
        F.when(old_value.isNull() & pts.isNotNull(), F.lit("fill"))
        .when((F.coalesce(F.length("old_text"), F.lit(0)) > 0) & pts.isNull(), F.lit("clear"))
        .when(old_value == pts, F.lit("same"))
        .when(old_value.isNotNull() & pts.isNotNull() & (old_value != pts), F.lit("change"))
        .otherwise(F.lit("none"))
    )
    return posted.select("course_id", "row_no", "email", "old_text", old_value.alias("old_value"), "points",
                         status.alias("status"))
