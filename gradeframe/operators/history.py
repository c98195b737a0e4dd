"""Quiz grades with the periods in which they were valid.

A grade changes when an export file arrives that gives the student a higher
total. Each student's totals are few, so their running maximum over the arrivals
needs no more than one student's rows at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Totals so close are the same grade.
SAME_TOTAL = 1e-9

STUDENT = ["course_id", "email"]


def total_versions(totals: DataFrame, exports: DataFrame) -> DataFrame:
    """Each student's successive best totals: ``version`` (from 1), ``valid_from``,
    ``valid_to``, ``current``, ``file`` and ``total``.

    A file arrives with its first upload; those that no upload lists arrive last, together.
    """
    arrivals = exports.groupBy("course_id", "file").agg(F.min("uploaded_at").alias("valid_from"))
    arrived = Window.partitionBy(*STUDENT, "valid_from")
    at_once = totals.join(arrivals, ["course_id", "file"], "left").withColumn("best", F.max("total").over(arrived)).where(
        F.col("total") >= F.col("best") - SAME_TOTAL).groupBy(*STUDENT, "valid_from").agg(
        F.max("total").alias("total"), F.min("file").alias("file"))
    in_order = Window.partitionBy(*STUDENT).orderBy(F.col("valid_from").asc_nulls_last())
    before = F.max("total").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    risen = at_once.withColumn("before", before).where(F.col("before").isNull() | (F.col("total") > F.col("before") + SAME_TOTAL))
    return risen.select(
        *STUDENT, F.row_number().over(in_order).alias("version"), "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        F.lead("total").over(in_order).isNull().alias("current"), "file", "total")


def quiz_grade_history(grades: DataFrame, destinations: DataFrame, totals: DataFrame, exports: DataFrame) -> DataFrame:
    """The versions of every quiz grade that ``grades`` has points for."""
    graded = grades.where(F.col("points").isNotNull()).select("course_id", "row_no", "email").distinct()
    return graded.join(total_versions(totals, exports), STUDENT).join(destinations.select("course_id", "points_possible"), "course_id").select(
        "course_id", "row_no", "email", "version", "valid_from", "valid_to", "current", "file",
        (F.col("total") * F.col("points_possible")).alias("points"))
