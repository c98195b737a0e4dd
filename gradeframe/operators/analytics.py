"""Course analytics over the graded quiz: topics, distributions, per-file and
per-problem statistics, and monitoring views.

All of them are aggregations with a map-side combine; ranking windows are
either bounded (top-k, with Spark's per-partition group limit) or run over a
few rows per group (one per file or bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeframe.functions import canonical_topic, is_present, seconds_between, topic_column
from gradeframe.operators.scoring import file_divisors
from gradeframe.operators.stats import equal_width_histogram, exact_percentiles, nearest_rank
from gradeframe.policy import DEFAULT_POLICY, REASON_LATE, REASON_VERSION, QuizPolicy

PERCENTILE_LEVELS = [0.1, 0.25, 0.5, 0.75, 0.9]


def problem_topics(flagged: DataFrame, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each problem of each file with a kept attempt: the title of its earliest
    kept row and the first policy topic the title names."""
    return (
        flagged.where(F.col("kept"))
        .groupBy("course_id", "file", "problem_id")
        .agg(F.min_by("title", "row_no").alias("title"))
        .withColumn("topic", canonical_topic("title", policy))
    )


def quiz_topic_matrix(best: DataFrame, topics: DataFrame, totals: DataFrame, roster: DataFrame,
                      policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per (course, file, email): best score per topic (0 when the file has the
    topic but the student has no score for it; null when the file lacks the
    topic), the file total and the student number."""
    bt = best.join(topics.select("course_id", "file", "problem_id", "topic"), ["course_id", "file", "problem_id"],
                   "left")
    names = [topic_column(t) for t in policy.topics]
    student = bt.groupBy("course_id", "file", "email").agg(
        *[F.max(F.when(F.col("topic") == t, F.col("best_score"))).alias(f"_s_{n}")
          for t, n in zip(policy.topics, names)])
    has = bt.groupBy("course_id", "file").agg(
        *[F.bool_or(F.col("topic") == t).alias(f"_f_{n}") for t, n in zip(policy.topics, names)])
    number = (roster.where(F.col("email").isNotNull())
              .groupBy("course_id", "email").agg(F.min_by("student_num", "row_no").alias("student_number")))
    return (
        totals.select("course_id", "file", "email", "total")
        .join(student, ["course_id", "file", "email"], "left")
        .join(has, ["course_id", "file"], "left")
        .join(number, ["course_id", "email"], "left")
        .select("course_id", "file", "email",
                *[F.coalesce(F.col(f"_s_{n}"), F.when(F.col(f"_f_{n}"), F.lit(0.0))).alias(n) for n in names],
                "total", "student_number")
    )


def quiz_score_histogram(totals: DataFrame, bins: int = 15) -> DataFrame:
    """Fifteen equal-width bins of file-by-student totals per course."""
    return equal_width_histogram(totals, ["course_id"], "total", bins)


def problem_difficulty(best: DataFrame) -> DataFrame:
    return best.groupBy("course_id", "problem_id").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("best_score").alias("mean_best"),
        F.count(F.when(F.col("best_score") == 1, 1)).alias("full_marks"),
        F.avg("attempts").alias("mean_attempts"),
    )


def quiz_file_stats(landed: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per accepted quiz file: slot, version, attempts, students, problems,
    kept and late rows."""
    base = landed.groupBy("course_id", "file").agg(
        F.min("day").alias("day"), F.min("hour").alias("hour"), F.min("version").alias("version"),
        F.min("slot_start").alias("slot_start"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("email").alias("students"),
        F.count_distinct("problem_id").alias("problems"),
    )
    rules = flagged.groupBy("course_id", "file").agg(
        F.count_distinct(F.when(F.col("kept"), F.col("row_no"))).alias("kept_rows"),
        F.count_distinct(F.when(F.array_contains("reasons", REASON_LATE), F.col("row_no"))).alias("late_rows"),
    )
    return base.join(rules, ["course_id", "file"], "left").select(
        "course_id", "file", "day", "hour", "version", "slot_start", "attempts", "students", "problems",
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
    )


def late_submission_profile(violations: DataFrame) -> DataFrame:
    """How late the late attempts were, per file (lower median by nearest rank)."""
    late = violations.where(F.col("reason") == REASON_LATE)
    return late.groupBy("course_id", "file").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("email").alias("late_students"),
        nearest_rank("seconds_past_due", 0.5).cast(late.schema["seconds_past_due"].dataType).alias("median_seconds"),
        F.max("seconds_past_due").alias("max_seconds"),
    )


def version_mismatch_by_version(flagged: DataFrame) -> DataFrame:
    """Attempts that reach the version check (on time, present) and fail it."""
    checked = flagged.where(~F.array_contains("reasons", REASON_LATE) & F.col("present"))
    mismatch = F.array_contains("reasons", REASON_VERSION)
    return checked.groupBy("course_id", "version").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(mismatch, 1)).alias("mismatched"),
        F.count_distinct(F.when(mismatch, F.col("email"))).alias("students_mismatched"),
    )


def early_submissions(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("submitted") < F.col("slot_start")).select(
        "course_id", "file", "row_no", "email", "submitted",
        seconds_between("submitted", "slot_start").alias("seconds_early"))


def vanished_problems(landed: DataFrame, best: DataFrame) -> DataFrame:
    """Landed problems that nobody attempted validly in their file."""
    per_problem = landed.groupBy("course_id", "file", "problem_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("email").alias("students"))
    landed_per_file = landed.groupBy("course_id", "file").agg(
        F.count_distinct("problem_id").alias("problems_landed"))
    return (
        per_problem.join(best.select("course_id", "file", "problem_id").distinct(),
                         ["course_id", "file", "problem_id"], "left_anti")
        .join(landed_per_file, ["course_id", "file"])
        .join(file_divisors(best), ["course_id", "file"], "left")
        .select("course_id", "file", "problem_id", "attempts", "students", "problems_landed",
                F.coalesce("divisor", F.lit(0)).cast("long").alias("divisor"))
    )


def retake_improvement(totals: DataFrame, landed: DataFrame) -> DataFrame:
    """First sitting against best sitting for students with totals in several files."""
    starts = landed.groupBy("course_id", "file").agg(F.min("slot_start").alias("slot_start"))
    order = F.struct(F.col("slot_start"), F.col("file"))
    return (
        totals.join(starts, ["course_id", "file"], "left")
        .groupBy("course_id", "email")
        .agg(F.count(F.lit(1)).alias("files"), F.min_by("file", order).alias("first_file"),
             F.min_by("total", order).alias("first_total"), F.max("total").alias("best_total"))
        .where(F.col("files") >= 2)
        .select("course_id", "email", "files", "first_file", "first_total", "best_total",
                (F.col("best_total") - F.col("first_total")).alias("gain"))
    )


def course_top_scorers(best_totals: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` best totals per course, ties kept. The rank filter lets Spark
    keep only the local top rows of each partition before shuffling."""
    w = Window.partitionBy("course_id").orderBy(F.col("best_total").desc())
    return (
        best_totals.select("course_id", "email", "best_total", F.rank().over(w).alias("rank"))
        .where(F.col("rank") <= k)
    )


def graded_points(grades: DataFrame) -> DataFrame:
    return grades.where(F.col("points").isNotNull()).select("course_id", "row_no", "email", "points").distinct()


def score_percentiles_by_course(grades: DataFrame, levels: list[float] = PERCENTILE_LEVELS) -> DataFrame:
    """Exact nearest-rank percentiles of quiz points per course."""
    return exact_percentiles(graded_points(grades), ["course_id"], "points", levels)


def approx_total_quantiles(totals: DataFrame, levels: list[float] = PERCENTILE_LEVELS,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of file totals per course from one mergeable sketch
    per course (rank error at most n / accuracy)."""
    return (
        totals.groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("total", levels, accuracy).alias("_v"))
        .select("course_id", "n", F.posexplode("_v").alias("_i", "value"))
        .select("course_id", F.element_at(F.array(*[F.lit(float(q)) for q in levels]), F.col("_i") + 1)
                .alias("q"), "n", "value")
    )


def approx_distinct_submitters(subs: DataFrame, entries_log2: int = 14) -> DataFrame:
    """Distinct submitters per file from one mergeable sketch per file, which is
    exact below ``2 ** entries_log2`` emails and within about 1 % above."""
    return subs.groupBy("course_id", "file").agg(
        F.theta_sketch_agg("email", entries_log2).alias("_sketch"), F.count(F.lit(1)).alias("rows")).select(
        "course_id", "file", F.coalesce(F.theta_sketch_estimate("_sketch"), F.lit(0)).cast("double").alias("estimate"),
        "rows")


def topic_performance_by_course(matrix: DataFrame, policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    names = [topic_column(t) for t in policy.topics]
    long = matrix.select(
        "course_id",
        F.explode(F.array(*[F.struct(F.lit(n).alias("topic"), F.col(n).alias("v")) for n in names])).alias("_t"),
    ).select("course_id", "_t.topic", "_t.v").where(F.col("v").isNotNull())
    return long.groupBy("course_id", "topic").agg(
        F.count(F.lit(1)).alias("students"), F.avg("v").alias("mean_score"),
        (F.count(F.when(F.col("v") == 0, 1)) / F.count(F.lit(1))).alias("zero_share"))


def course_quiz_summary(grades: DataFrame, ungraded: DataFrame) -> DataFrame:
    base = grades.groupBy("course_id").agg(
        F.count_distinct("row_no").alias("enrolled"),
        F.count_distinct(F.when(F.col("points").isNotNull(), F.col("row_no"))).alias("graded"))
    mean = graded_points(grades).groupBy("course_id").agg(F.avg("points").alias("mean_points"))
    ung = ungraded.groupBy("course_id").agg(
        F.count_distinct(F.when(F.col("file").isNotNull(), F.col("email"))).alias("ungraded_submitters"),
        F.count(F.when(F.col("file").isNull(), 1)).alias("no_submission"))
    return (
        base.join(mean, "course_id", "left").join(ung, "course_id", "left")
        .select("course_id", "enrolled", "graded", "mean_points",
                F.coalesce("ungraded_submitters", F.lit(0)).cast("long").alias("ungraded_submitters"),
                F.coalesce("no_submission", F.lit(0)).cast("long").alias("no_submission"))
    )


def student_course_load(enrolled: DataFrame, index: DataFrame) -> DataFrame:
    """Per student number: courses listing the student, and courses where one of
    the student's class-list emails submitted quiz work."""
    rows = enrolled.where(F.col("student_num").isNotNull()).select("course_id", "student_num", "email")
    courses = rows.groupBy("student_num").agg(F.count_distinct("course_id").alias("courses"))
    quiz = (
        rows.join(index.select("course_id", "email").distinct(), ["course_id", "email"], "left_semi")
        .groupBy("student_num").agg(F.count_distinct("course_id").alias("quiz_courses"))
    )
    return courses.join(quiz, "student_num", "left").select(
        "student_num", "courses", F.coalesce("quiz_courses", F.lit(0)).cast("long").alias("quiz_courses"))


def late_uploads(export_files: DataFrame, landed: DataFrame, days: int = 7) -> DataFrame:
    """Accepted quiz files first uploaded more than ``days`` days after their slot ended."""
    ends = landed.groupBy("course_id", "file").agg(F.min("slot_end").alias("slot_end"))
    ups = export_files.groupBy("course_id", "file").agg(
        F.min("uploaded_at").alias("first_upload"), F.count(F.lit(1)).alias("listings"))
    return (
        ends.join(ups, ["course_id", "file"])
        .where(F.col("first_upload") > F.col("slot_end") + F.make_dt_interval(F.lit(days)))
        .select("course_id", "file", "slot_end", "first_upload",
                (seconds_between("slot_end", "first_upload") / 3600.0).alias("delay_hours"), "listings")
    )


def ten_minute_window(ts) -> F.Column:
    """Start of the ten-minute clock window holding a timestamp."""
    t = F.col(ts)
    return F.date_trunc("hour", t).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), (F.floor(F.minute(t) / 10) * 10).cast("int"))


def attempts_per_window(landed: DataFrame) -> DataFrame:
    """Attempts and distinct submitters per course in ten-minute windows."""
    return (
        landed.withColumn("window_start", ten_minute_window("submitted"))
        .groupBy("course_id", "window_start")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("email").alias("students"))
        .select("course_id", "window_start",
                (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(10))).alias("window_end"),
                "attempts", "students")
    )


def attendance_rate_by_section(attendance: DataFrame) -> DataFrame:
    """Share of students marked present on each practical's attendance sheet."""
    present = is_present("present_text")
    return attendance.groupBy("course_id", "sheet").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(present, 1)).alias("present"),
        F.count("time_out").alias("signed_out"),
    ).withColumn("rate", F.col("present") / F.col("rows"))
