"""Properties of the grading plan that must hold on any data."""

from pyspark.sql import functions as F

from gradeframe import jobs
from gradeframe.plans.quiz import QuizPlan
from gradeframe.policy import QuizPolicy
from gradeframe.sources.tables import SCHEMAS, CourseTables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_repartitioning_changes_nothing(spark, data_root):
    root = str(data_root / "odd")
    t = CourseTables.load(spark, root)
    shuffled = CourseTables(**{n: getattr(t, n).repartition(7, F.rand(3)) for n in SCHEMAS})
    assert rows(QuizPlan(t).grades) == rows(QuizPlan(shuffled).grades)
    assert rows(QuizPlan(t).ungraded) == rows(QuizPlan(shuffled).ungraded)


def test_adding_a_course_never_changes_another(spark, data_root):
    root = str(data_root / "sf0.001")
    t = CourseTables.load(spark, root)
    course = t.gradebook.select("course_id").distinct().orderBy("course_id").first()[0]
    alone = CourseTables(**{n: getattr(t, n).where(F.col("course_id") == course) for n in SCHEMAS})
    full = QuizPlan(t).grades.where(F.col("course_id") == course)
    assert rows(QuizPlan(alone).grades) == rows(full)


def test_kept_xor_reasons_when_enforced(spark, data_root):
    flags = jobs.attempt_rule_flags(spark, str(data_root / "odd"))
    bad = flags.where(F.col("kept") == (F.size("reasons") > 0)).count()
    assert bad == 0


def test_unenforced_rules_keep_on_time_rows(spark, data_root):
    t = CourseTables.load(spark, str(data_root / "odd"))
    off = QuizPlan(t, QuizPolicy(enforce_attendance=False, enforce_version=False)).flagged
    late = F.col("submitted") > F.col("cutoff")
    assert off.where(~late & ~F.col("kept")).count() == 0
    assert off.where(late & F.col("kept")).count() == 0


def test_file_totals_between_zero_and_one(spark, data_root):
    totals = jobs.file_totals(spark, str(data_root / "sf0.001"))
    assert totals.where((F.col("total") < 0) | (F.col("total") > 1)).count() == 0


def test_histogram_counts_every_total(spark, data_root):
    root = str(data_root / "sf0.01")
    hist = jobs.quiz_score_histogram(spark, root).groupBy("course_id").agg(F.sum("n").alias("n"),
                                                                         F.count(F.lit(1)).alias("bins"))
    totals = jobs.file_totals(spark, root).groupBy("course_id").count()
    joined = hist.join(totals, "course_id", "full_outer").collect()
    assert all(r["n"] == r["count"] and r["bins"] == 15 for r in joined)
