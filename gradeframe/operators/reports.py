"""Single-assignment exports (per-problem reports and total-score reports)
turned into gradebook points, and the merge of successive uploads.

A report file is graded only when it is not quarantined and its chosen
assignment id names a gradebook column. The file list is a few rows per
course, so posting a file to every student is a join on the course key with a
small side, not a product of two large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeframe.functions import parse_percent
from gradeframe.operators.gradebook import IDENTITY, cell_at
from gradeframe.operators.landing import FILE_KEY, usable_problem_reports, usable_total_reports
from gradeframe.operators.scoring import exact_sum


def _used_files(rows: DataFrame, targets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Files of ``rows`` whose upload target is 'ok', with header and points possible."""
    pp = assignments.select("course_id", "position", "points_possible")
    return (
        rows.select(*FILE_KEY).distinct()
        .join(targets.where(F.col("status") == "ok").select(*FILE_KEY, "header", "position"), FILE_KEY)
        .join(pp, ["course_id", "position"], "left")
        .select(*FILE_KEY, "header", "points_possible")
    )


def problem_report_matrix(problem_reports: DataFrame, total_reports: DataFrame) -> DataFrame:
    """Student x problem grid of each usable per-problem report, long form;
    unattempted problems are 0."""
    usable = usable_problem_reports(problem_reports, total_reports)
    emails = usable.where(F.col("email").isNotNull()).select(*FILE_KEY, "email").distinct()
    problems = usable.select(*FILE_KEY, "problem_id").distinct()
    scores = usable.where(F.col("email").isNotNull()).select(
        *FILE_KEY, "email", "problem_id", parse_percent("pct").alias("_score"))
    return (
        emails.join(problems, FILE_KEY)
        .join(scores, [*FILE_KEY, "email", "problem_id"], "left")
        .select(*FILE_KEY, "email", "problem_id", F.coalesce("_score", F.lit(0.0)).alias("score"))
    )


def _report_fractions(usable: DataFrame) -> DataFrame:
    """Each email's summed scores in a file over the file's distinct problems."""
    divisor = usable.groupBy(*FILE_KEY).agg(F.count_distinct("problem_id").alias("divisor"))
    return (
        usable.where(F.col("email").isNotNull())
        .withColumn("_score", parse_percent("pct"))
        .groupBy(*FILE_KEY, "email").agg(exact_sum("_score").alias("_sum"))
        .join(divisor, FILE_KEY)
        .select(*FILE_KEY, "email", (F.col("_sum").cast("double") / F.col("divisor")).alias("fraction"))
    )


def grade_problem_reports(problem_reports: DataFrame, total_reports: DataFrame, targets: DataFrame,
                          assignments: DataFrame, class_rows: DataFrame) -> DataFrame:
    """Points per class-list row for every usable per-problem report file:
    summed scores over the file's distinct problems, times points possible."""
    usable = usable_problem_reports(problem_reports, total_reports)
    files = _used_files(usable, targets, assignments)
    return (
        class_rows.select("course_id", "row_no", "login", "email")
        .join(files, "course_id")
        .join(_report_fractions(usable), [*FILE_KEY, "email"], "left")
        .select(*FILE_KEY, "header", "row_no", "login", "email",
                (F.col("fraction") * F.col("points_possible")).alias("points"))
    )


def report_grades_by_roster_email(problem_reports: DataFrame, total_reports: DataFrame, targets: DataFrame,
                                  assignments: DataFrame, gradebook: DataFrame, roster: DataFrame) -> DataFrame:
    """Report points of roster emails that no gradebook login leads to, so that no
    import reaches them. ``blank_login`` tells students who are in the gradebook by
    their number, but without a login."""
    students = gradebook.where(F.col("row_no") >= 2)
    logins = students.where(F.col("login").isNotNull()).select("course_id", "login", F.lit(True).alias("found")).distinct()
    blank = students.where(F.col("login").isNull() & F.col("student_num").isNotNull()).select(
        "course_id", "student_num", F.lit(True).alias("blank")).distinct()
    unreachable = (
        roster.where(F.col("email").isNotNull())
        .join(logins, ["course_id", "login"], "left").join(blank, ["course_id", "student_num"], "left")
        .groupBy("course_id", "email").agg(F.count("found").alias("found"), (F.count("blank") > 0).alias("blank_login"))
        .where("found = 0")
    )
    usable = usable_problem_reports(problem_reports, total_reports)
    return (
        unreachable.join(_used_files(usable, targets, assignments), "course_id")
        .join(_report_fractions(usable), [*FILE_KEY, "email"], "left")
        .select(*FILE_KEY, "header", "email", (F.col("fraction") * F.col("points_possible")).alias("points"), "blank_login")
    )


def score_ratio(total, maximum) -> F.Column:
    """Total / maximum clamped to [0, 1]. With a zero maximum a positive total
    gives 1, a negative one 0, and 0 gives null; a null total stays null."""
    t, m = F.col(total), F.col(maximum)
    raw = (
        F.when(m == 0, F.when(t > 0, F.lit(1.0)).when(t < 0, F.lit(0.0)))
        .otherwise(F.try_divide(t, m))
    )
    return F.when(raw < 0, F.lit(0.0)).when(raw > 1, F.lit(1.0)).otherwise(raw)


def grade_total_reports(problem_reports: DataFrame, total_reports: DataFrame, targets: DataFrame,
                        assignments: DataFrame, gradebook: DataFrame) -> DataFrame:
    """Points per gradebook student for every usable total-score file, matched
    by exact login; no roster needed."""
    usable = usable_total_reports(problem_reports, total_reports)
    files = _used_files(usable, targets, assignments)
    ratio = usable.where(F.col("login").isNotNull()).select(
        *FILE_KEY, "login", score_ratio("total_score", "max_points").alias("ratio"))
    return (
        gradebook.where(F.col("row_no") >= 2).select("course_id", "row_no", "login")
        .join(files, "course_id")
        .join(ratio, [*FILE_KEY, "login"], "left")
        .select(*FILE_KEY, "header", "row_no", "login", (F.col("ratio") * F.col("points_possible")).alias("points"))
    )


def merge_report_grades(problem_grades: DataFrame, total_grades: DataFrame, export_files: DataFrame) -> DataFrame:
    """One current grade column per (course, header): the rows of the most
    recently uploaded file win (ties to the greatest file name)."""
    rows = (
        problem_grades.select(*FILE_KEY, "header", "row_no", "login", "points")
        .unionByName(total_grades.select(*FILE_KEY, "header", "row_no", "login", "points"))
    )
    uploads = export_files.groupBy(*FILE_KEY).agg(F.max("uploaded_at").alias("uploaded_at"))
    files = rows.select(*FILE_KEY, "header").distinct().join(uploads, FILE_KEY, "left")
    winners = files.groupBy("course_id", "header").agg(
        F.max_by("file", F.struct(F.col("uploaded_at"), F.col("file"))).alias("file"))
    return (
        rows.join(winners, ["course_id", "header", "file"], "left_semi")
        .join(uploads, FILE_KEY, "left")
        .select("course_id", "header", "file", "uploaded_at", "row_no", "login", "points")
    )



def report_import_rows(grades: DataFrame, targets: DataFrame, gradebook: DataFrame) -> DataFrame:
    """Import layout of each graded report file: the gradebook's metadata rows
    (with their cell at the file's column), then the file's rows in template
    order. Columns are those of the quiz import plus ``file``; ``line`` numbers
    the rows of one file (bounded by the course's enrollment)."""
    files = grades.select(*FILE_KEY, "header").distinct().join(
        targets.select(*FILE_KEY, "position"), FILE_KEY)
    meta = (
        gradebook.where(F.col("row_no") < 2).join(files, "course_id")
        .select(*FILE_KEY, "row_no", *IDENTITY, "header", cell_at("cells", "position").alias("meta_text"),
                F.lit(None).cast("double").alias("points"))
    )
    identity = gradebook.select("course_id", "row_no", *[c for c in IDENTITY if c != "login"])
    students = grades.join(identity, ["course_id", "row_no"]).select(
        *FILE_KEY, "row_no", *IDENTITY, "header", F.lit(None).cast("string").alias("meta_text"), "points")
    w = Window.partitionBy(*FILE_KEY).orderBy("row_no", "login", F.col("points").asc_nulls_first())
    return meta.unionByName(students).select(
        *FILE_KEY, F.row_number().over(w).cast("long").alias("line"), "row_no", *IDENTITY, "header", "meta_text",
        "points")
