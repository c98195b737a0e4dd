"""Streaming jobs: after all files arrive, the tables equal the batch jobs,
whatever the arrival order and however often the stream stops and resumes."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gradeframe import jobs
from gradeframe.sources.tables import CourseTables, read_table
from gradeframe.streaming import quiz as streams


def stage(spark, root, dest, reverse=False):
    """Quiz exports as arriving files: one Parquet file per export file, with
    modification times in upload order (or the reverse)."""
    subs = read_table(spark, root, "quiz_submissions")
    first = read_table(spark, root, "export_files").groupBy("course_id", "file").agg(F.min("uploaded_at").alias("u"))
    files = subs.select("course_id", "file").distinct().join(first, ["course_id", "file"], "left")
    key = F.col("u").desc_nulls_first() if reverse else F.col("u").asc_nulls_last()
    arrivals = files.withColumn("arrival", F.row_number().over(Window.orderBy(key, "course_id", "file")))
    (subs.join(arrivals.select("course_id", "file", "arrival"), ["course_id", "file"]).repartition("arrival")
     .write.partitionBy("arrival").parquet(dest))
    for part in Path(dest).glob("arrival=*"):
        n = int(part.name.split("=", 1)[1])
        for f in part.glob("*.parquet"):
            os.utime(f, (1_600_000_000 + n, 1_600_000_000 + n))
    return dest


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def root(data_root):
    return str(data_root / "sf0.001")


def test_landing_survives_stop_and_resume(spark, root, scratch_dir):
    src = stage(spark, root, f"{scratch_dir}/arrivals")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    assert streams.stream_land_quiz_attempts(spark, src, out, ck, max_files_per_trigger=7, stop_after_batches=2) == 2
    partial = streams.read_landed(spark, out).count()
    assert 0 < partial < jobs.land_quiz_attempts(spark, root).count()
    streams.stream_land_quiz_attempts(spark, src, out, ck, max_files_per_trigger=7)
    assert rows(streams.read_landed(spark, out)) == rows(jobs.land_quiz_attempts(spark, root))
    assert rows(streams.read_quarantine(spark, out)) == rows(jobs.quiz_file_quarantine(spark, root))
    # a further run with nothing new changes nothing
    assert streams.stream_land_quiz_attempts(spark, src, out, ck, max_files_per_trigger=7) == 0


def test_violation_log_equals_batch(spark, root, scratch_dir):
    src = stage(spark, root, f"{scratch_dir}/arrivals")
    attendance = CourseTables.load(spark, root).attendance
    for stop in (1, None):
        streams.stream_violation_log(spark, src, attendance, f"{scratch_dir}/out", f"{scratch_dir}/ck",
                                     max_files_per_trigger=9, stop_after_batches=stop)
    assert rows(streams.read_violation_log(spark, f"{scratch_dir}/out")) == rows(jobs.quiz_violations(spark, root))


@pytest.mark.parametrize("reverse", [False, True])
def test_grades_independent_of_arrival_order(spark, root, scratch_dir, reverse):
    src = stage(spark, root, f"{scratch_dir}/arrivals", reverse=reverse)
    tables = CourseTables.load(spark, root)
    for stop in (2, None):
        streams.stream_quiz_grades(spark, src, tables, f"{scratch_dir}/out", f"{scratch_dir}/ck",
                                   max_files_per_trigger=12, stop_after_batches=stop)
    assert rows(streams.read_grades(spark, f"{scratch_dir}/out")) == rows(jobs.grade_quiz(spark, root))
    changes = spark.read.parquet(f"{scratch_dir}/out/changes")
    key = ["course_id", "row_no", "email"]
    assert changes.where(F.col("points").isNotNull()).select(*key).distinct().count() == \
        jobs.grade_quiz(spark, root).where(F.col("points").isNotNull()).select(*key).distinct().count()


def test_grades_read_the_scores_of_a_batch_once(spark, root, scratch_dir, monkeypatch):
    src, read = stage(spark, root, f"{scratch_dir}/arrivals"), spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    exports = streams.quiz_export_stream
    monkeypatch.setattr(streams, "quiz_export_stream", lambda *args: exports(*args).withColumn(
        "pct", F.udf(counted, "string")("pct")))
    assert streams.stream_quiz_grades(spark, src, CourseTables.load(spark, root), f"{scratch_dir}/out", f"{scratch_dir}/ck") == 1
    assert read.value == spark.read.parquet(src).count()


def test_activity_windows_save_state_in_few_partitions(spark, scratch_dir):
    schema = streams.landed_schema()
    attempt = {"course_id": "c", "file": "f", "row_no": 2, "email": "a@example.org", "submitted": datetime(2024, 1, 5, 10, 3)}
    spark.createDataFrame([tuple(attempt.get(name) for name in schema.fieldNames())], schema).write.parquet(f"{scratch_dir}/landed/attempts")
    asked = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        streams.stream_attempts_per_window(spark, f"{scratch_dir}/landed", f"{scratch_dir}/out", f"{scratch_dir}/ck")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", asked)
    folders = [name for name in os.listdir(f"{scratch_dir}/ck/state/0") if name.isdigit()]
    assert 0 < len(folders) <= spark.sparkContext.defaultParallelism
    assert [(r.attempts, r.students) for r in streams.read_attempts_per_window(spark, f"{scratch_dir}/out").collect()] == [(1, 1)]


def test_activity_windows_equal_batch(spark, root, scratch_dir):
    src = stage(spark, root, f"{scratch_dir}/arrivals")
    streams.stream_land_quiz_attempts(spark, src, f"{scratch_dir}/landed", f"{scratch_dir}/ck1",
                                      max_files_per_trigger=20)
    for stop in (1, None):
        streams.stream_attempts_per_window(spark, f"{scratch_dir}/landed", f"{scratch_dir}/out", f"{scratch_dir}/ck2",
                                           max_files_per_trigger=2, stop_after_batches=stop)
    assert rows(streams.read_attempts_per_window(spark, f"{scratch_dir}/out")) == rows(
        jobs.attempts_per_window(spark, root))


def test_a_backlog_of_small_exports_takes_one_batch(spark, root, scratch_dir):
    src = stage(spark, root, f"{scratch_dir}/arrivals")
    assert len(list(Path(src).glob("arrival=*"))) > 1
    tables = CourseTables.load(spark, root)
    out = {name: (f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-ck") for name in ("landed", "violations", "grades", "windows")}
    assert streams.stream_land_quiz_attempts(spark, src, *out["landed"]) == 1
    assert streams.stream_violation_log(spark, src, tables.attendance, *out["violations"]) == 1
    assert streams.stream_quiz_grades(spark, src, tables, *out["grades"]) == 1
    assert streams.stream_attempts_per_window(spark, out["landed"][0], *out["windows"]) == 1
    assert rows(streams.read_landed(spark, out["landed"][0])) == rows(jobs.land_quiz_attempts(spark, root))
