"""Timed-quiz exports processed continuously as whole export files arrive.

The source is a folder that receives quiz exports as Parquet files, each holding
every row of one or more export files (files never change after arrival). Spark's file
source tracks which files were processed in the checkpoint. A micro-batch is
bounded by the volume of its files (or by their number, where a job asks for it),
so a backlog of many small exports takes few batches. Since a batch holds whole
export files, the batch code is exactly the batch-mode landing, rules and scoring.

Every job writes through ``gradeframe.streaming.state`` so that a replayed
batch overwrites its own output: stops and restarts neither lose nor
duplicate rows. Nothing uses a watermark; late files are processed like any
other, as the audit needs every late attempt.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradeframe.operators import audit, gradebook, landing, rules, scoring
from gradeframe.operators.analytics import ten_minute_window
from gradeframe.policy import DEFAULT_POLICY, QuizPolicy
from gradeframe.sources.tables import SCHEMAS, CourseTables
from gradeframe.streaming import state

QUIZ_COLUMNS = [f.name for f in SCHEMAS["quiz_submissions"].fields]

#: The files of a micro-batch have about so many bytes, unless their number is given.
BATCH_BYTES = 1 << 30


def _file_stream(spark: SparkSession, schema: T.StructType, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """Arriving Parquet files (oldest first), in batches of bounded volume or number."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def quiz_export_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Quiz export rows as a stream of arriving files (oldest first)."""
    return _file_stream(spark, SCHEMAS["quiz_submissions"], source_dir, max_files_per_trigger).select(*QUIZ_COLUMNS)


STOP_MESSAGE = "run stopped early on request"


class StopRun(Exception):
    """Raised inside a batch to end a run early; that batch is not committed."""


def _run(stream: DataFrame, handler, checkpoint: str, stop_after_batches: int | None = None,
         output_mode: str = "append") -> int:
    """Process everything available, in bounded batches, then stop.

    ``stop_after_batches`` ends the query early, as a stop or a crash would;
    the next call resumes from the checkpoint. Returns the batches completed."""
    done = {"n": 0}

    def guarded(df: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and done["n"] >= stop_after_batches:
            raise StopRun(STOP_MESSAGE)
        handler(df, batch_id)
        done["n"] += 1

    # every partition of a running aggregation saves its state in each batch, however little that is; a stream takes
    # the number from the session when it first starts and keeps it in its checkpoint
    conf, partitions = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    asked = conf.get(partitions)
    if output_mode == "update":
        conf.set(partitions, min(int(asked), stream.sparkSession.sparkContext.defaultParallelism))
    try:
        query = (stream.writeStream.outputMode(output_mode).foreachBatch(guarded)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        conf.set(partitions, asked)
    try:
        query.awaitTermination()
    except Exception as err:
        if stop_after_batches is None or STOP_MESSAGE not in str(err):
            raise
    return done["n"]


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` computed once for all its uses in a batch, and released afterwards."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


# ---------------------------------------------------------------- landing

def landed_schema() -> T.StructType:
    return T.StructType([
        T.StructField("course_id", T.StringType()), T.StructField("file", T.StringType()),
        T.StructField("row_no", T.LongType()), T.StructField("email", T.StringType()),
        T.StructField("student", T.StringType()), T.StructField("problem_id", T.LongType()),
        T.StructField("title", T.StringType()), T.StructField("assignment_title", T.StringType()),
        T.StructField("pct", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("submitted", T.TimestampNTZType()), T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()), T.StructField("version", T.StringType()),
        T.StructField("slot_start", T.TimestampNTZType()), T.StructField("slot_end", T.TimestampNTZType()),
    ])


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("course_id", T.StringType()), T.StructField("file", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("emails", T.LongType()),
])


def stream_land_quiz_attempts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                              policy: QuizPolicy = DEFAULT_POLICY, max_files_per_trigger: int | None = None,
                              stop_after_batches: int | None = None) -> int:
    """Land arriving quiz exports: typed attempts to ``<out>/attempts``, partitioned by
    course, and rejected files to ``<out>/quarantine``. Returns the batches processed."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = landing.land_quiz_rows(batch, policy).select(*landed_schema().fieldNames())
        state.write_batch(rows, f"{out}/attempts", batch_id, "course_id")
        state.write_batch(landing.quiz_file_quarantine(batch), f"{out}/quarantine", batch_id)

    return _run(quiz_export_stream(spark, source_dir, max_files_per_trigger), handle, checkpoint,
                stop_after_batches)


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    return state.read_log(spark, f"{out_dir.rstrip('/')}/attempts", landed_schema()).select(
        *landing.LANDED_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return state.read_log(spark, f"{out_dir.rstrip('/')}/quarantine", QUARANTINE_SCHEMA).select(
        *QUARANTINE_SCHEMA.fieldNames())


# ---------------------------------------------------------------- violation log

def stream_violation_log(spark: SparkSession, source_dir: str, attendance: DataFrame, out_dir: str,
                         checkpoint: str, policy: QuizPolicy = DEFAULT_POLICY, max_files_per_trigger: int | None = None,
                         stop_after_batches: int | None = None) -> int:
    """Append the rule violations of every arriving export to ``<out>/violations``."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = rules.flag_attempts(landing.land_quiz_rows(batch, policy), attendance, policy)
        state.write_batch(audit.quiz_violations(flagged), f"{out}/violations", batch_id)

    return _run(quiz_export_stream(spark, source_dir, max_files_per_trigger), handle, checkpoint,
                stop_after_batches)


VIOLATION_SCHEMA = T.StructType([
    T.StructField("course_id", T.StringType()), T.StructField("file", T.StringType()),
    T.StructField("row_no", T.LongType()), T.StructField("student", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("student_num_text", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("submitted", T.TimestampNTZType()),
    T.StructField("pct", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("assignment_title", T.StringType()), T.StructField("present", T.BooleanType()),
    T.StructField("cutoff", T.TimestampNTZType()), T.StructField("seconds_past_due", T.DoubleType()),
])


def read_violation_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return state.read_log(spark, f"{out_dir.rstrip('/')}/violations", VIOLATION_SCHEMA).select(
        *audit.VIOLATION_COLUMNS)


# ---------------------------------------------------------------- maintained grades

BEST_SCHEMA = T.StructType([
    T.StructField("course_id", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("best_total", T.DoubleType()), T.StructField("best_file", T.StringType()),
    T.StructField("files", T.LongType()),
])
SEEN_SCHEMA = T.StructType([T.StructField("course_id", T.StringType()), T.StructField("file", T.StringType())])


def stream_quiz_grades(spark: SparkSession, source_dir: str, tables: CourseTables, out_dir: str, checkpoint: str,
                       policy: QuizPolicy = DEFAULT_POLICY, max_files_per_trigger: int | None = None,
                       stop_after_batches: int | None = None) -> int:
    """Maintain quiz grades as exports arrive.

    A file's totals depend on that file alone, so each batch scores only its
    own files and merges them into the maintained best totals (a student's total
    only appears or rises). The grade table is then re-posted for the courses
    whose totals or quiz files changed, and the rows whose points changed are
    appended to ``<out>/changes``."""
    out = out_dir.rstrip("/")
    assignments = gradebook.gradebook_assignments(tables.gradebook, tables.gradebook_columns)
    targets = gradebook.resolve_upload_targets(tables.export_files, assignments)
    enrolled = gradebook.enrolled_students(tables.gradebook, tables.roster)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        old_best = state.latest_snapshot(spark_, f"{out}/best_totals", BEST_SCHEMA, before=batch_id)
        old_totals = old_best.select("course_id", "email", F.col("best_total").alias("total"),
                                     F.col("best_file").alias("file"), "files")
        with kept(landing.parse_quiz_rows(batch, policy)) as parsed:
            flagged = rules.flag_attempts(landing.accepted_rows(parsed), tables.attendance, policy)
            fresh = scoring.file_totals(scoring.best_attempts(flagged))
            merged = (
                old_totals.unionByName(fresh.select("course_id", "email", "total", "file", F.lit(1).cast("long")
                                                    .alias("files")))
                .groupBy("course_id", "email")
                .agg(F.max("total").alias("best_total"),
                     F.min_by("file", F.struct(-F.col("total"), F.col("file"))).alias("best_file"),
                     F.sum("files").alias("files"))
            )
            state.write_snapshot(merged, f"{out}/best_totals", batch_id)
            seen = (state.latest_snapshot(spark_, f"{out}/quiz_files", SEEN_SCHEMA, before=batch_id)
                    .unionByName(parsed.select("course_id", "file")).distinct())
            state.write_snapshot(seen, f"{out}/quiz_files", batch_id)

        best = state.latest_snapshot(spark_, f"{out}/best_totals", BEST_SCHEMA)
        files = state.latest_snapshot(spark_, f"{out}/quiz_files", SEEN_SCHEMA)
        destinations = gradebook.course_destinations(targets, files, tables.gradebook)
        grades = gradebook.grade_quiz(gradebook.post_quiz_grades(enrolled, destinations, best))
        old_grades = state.latest_snapshot(spark_, f"{out}/grades", grades.schema, before=batch_id)
        state.write_snapshot(grades, f"{out}/grades", batch_id)
        key = ["course_id", "row_no", "email"]
        now = state.latest_snapshot(spark_, f"{out}/grades", grades.schema)
        changed = now.join(old_grades.select(*key, F.col("points").alias("_old")), key, "left").where(
            ~F.col("points").eqNullSafe(F.col("_old"))).drop("_old")
        state.write_batch(changed, f"{out}/changes", batch_id)

    return _run(quiz_export_stream(spark, source_dir, max_files_per_trigger), handle, checkpoint,
                stop_after_batches)


def read_grades(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("course_id", T.StringType()), T.StructField("row_no", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in gradebook.IDENTITY],
        T.StructField("header", T.StringType()), T.StructField("email", T.StringType()),
        T.StructField("points", T.DoubleType()),
    ])
    return state.latest_snapshot(spark, f"{out_dir.rstrip('/')}/grades", schema).select(*gradebook.GRADE_COLUMNS)


# ---------------------------------------------------------------- activity windows

WINDOW_STATE_SCHEMA = T.StructType([
    T.StructField("course_id", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("email", T.StringType()), T.StructField("n", T.LongType()),
])


def landed_stream(spark: SparkSession, landed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed attempts (as written by the landing stream) read as a stream."""
    return _file_stream(spark, landed_schema(), f"{landed_dir.rstrip('/')}/attempts", max_files_per_trigger)


def stream_attempts_per_window(spark: SparkSession, landed_dir: str, out_dir: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> int:
    """Attempt counts per course and ten-minute window, kept current as landed
    attempts arrive.

    A streaming aggregation keyed by (course, window, email) keeps the running
    count in Spark's checkpointed state store (no watermark: late rows still
    count). Each trigger emits the keys it changed (update mode), which are
    upserted into the maintained table; distinct submitters are then a count of
    emails per window."""
    out = out_dir.rstrip("/")
    counts = (
        landed_stream(spark, landed_dir, max_files_per_trigger)
        .withColumn("window_start", ten_minute_window("submitted"))
        .groupBy("course_id", "window_start", "email")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    key = ["course_id", "window_start", "email"]

    def handle(updated: DataFrame, batch_id: int) -> None:
        spark_ = updated.sparkSession
        old = state.latest_snapshot(spark_, f"{out}/window_state", WINDOW_STATE_SCHEMA, before=batch_id)
        # used twice; without this, each use would run the aggregation with all its state anew
        updated = updated.select(*key, "n").persist()
        try:
            kept = old.join(updated.select(*key), [old[c].eqNullSafe(updated[c]) for c in key], "left_anti")
            merged = kept.unionByName(updated).coalesce(spark_.sparkContext.defaultParallelism)
            state.write_snapshot(merged, f"{out}/window_state", batch_id)
        finally:
            updated.unpersist()

    return _run(counts, handle, checkpoint, stop_after_batches, output_mode="update")


def read_attempts_per_window(spark: SparkSession, out_dir: str) -> DataFrame:
    st = state.latest_snapshot(spark, f"{out_dir.rstrip('/')}/window_state", WINDOW_STATE_SCHEMA)
    return (
        st.groupBy("course_id", "window_start")
        .agg(F.sum("n").alias("attempts"), F.count("email").alias("students"))
        .select("course_id", "window_start",
                (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(10))).alias("window_end"),
                F.col("attempts").cast("long").alias("attempts"), "students")
    )
