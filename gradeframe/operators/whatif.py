"""Quiz outcomes under alternative policies, evaluated in one pass.

Instead of re-running the pipeline per policy, one aggregation per student and
problem takes the best score under each scenario side by side. Only its result
is expanded over the (constant, small) list of scenarios, so attempts are never
copied, and every later aggregate is keyed by scenario.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeframe.functions import is_present, version_matches
from gradeframe.operators.rules import cutoff_column, join_attendance, rule_outcome
from gradeframe.operators.scoring import STUDENT_PROBLEM, best_totals, file_totals
from gradeframe.policy import DEFAULT_POLICY, QuizPolicy

DEFAULT_SCENARIOS = [
    (g, a, v) for g, a, v in itertools.product((0, 300), (True, False), (True, False))
]


def policy_what_if(landed_rows: DataFrame, attendance: DataFrame, scenarios=DEFAULT_SCENARIOS,
                   baseline=(0, True, True), policy: QuizPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per course and scenario ``(grace_seconds, enforce_attendance,
    enforce_version)``: students with a best total, their mean, and how many
    rose or fell against the baseline (a missing total ranks below any value)."""
    scen = F.array(*[
        F.struct(F.lit(int(g)).alias("grace_seconds"), F.lit(bool(a)).alias("enforce_attendance"),
                 F.lit(bool(v)).alias("enforce_version"))
        for g, a, v in scenarios
    ])
    base_sid = list(scenarios).index(tuple(baseline))
    joined = join_attendance(landed_rows, attendance, with_email=True)

    def kept(grace, enforce_attendance, enforce_version) -> Column:
        cutoff = cutoff_column(F.col("slot_start"), F.col("slot_end"), F.col("time_out"), F.lit(int(grace)))
        return rule_outcome(
            late=F.col("submitted") > cutoff,
            present=is_present("_present_text"),
            version_ok=version_matches("student_num", "version", policy),
            enforce_attendance=F.lit(bool(enforce_attendance)),
            enforce_version=F.lit(bool(enforce_version)),
        )[0]

    # a kept attempt without a score still counts as attempted, so both are carried
    outcomes = [F.struct(F.bool_or(kept(*s)).alias("kept"), F.max(F.when(kept(*s), F.col("score"))).alias("best_score"))
                for s in scenarios]
    best = (
        joined.groupBy(*STUDENT_PROBLEM).agg(F.array(*outcomes).alias("_outcomes"))
        .select(*STUDENT_PROBLEM, F.posexplode("_outcomes").alias("sid", "_outcome"))
        .where("_outcome.kept")
        .select("sid", *STUDENT_PROBLEM, "_outcome.best_score")
    )

    keys = ("sid",)
    totals = best_totals(file_totals(best, keys), keys).select("sid", "course_id", "email", "best_total")

    # a student's totals side by side, null where a scenario gives none
    by_student = totals.groupBy("course_id", "email").agg(
        F.array(*[F.max(F.when(F.col("sid") == i, F.col("best_total"))) for i in range(len(scenarios))]).alias("_totals"))
    grid = by_student.select("course_id", F.col("_totals")[base_sid].alias("_b"), F.posexplode("_totals").alias("sid", "best_total"))
    s, b = F.col("best_total"), F.col("_b")
    agg = grid.groupBy("course_id", "sid").agg(
        F.count(s).alias("students"), F.avg(s).alias("mean_total"),
        F.count(F.when((s > b) | (s.isNotNull() & b.isNull()), 1)).alias("raised"),
        F.count(F.when((s < b) | (s.isNull() & b.isNotNull()), 1)).alias("lowered"),
    )
    lookup = F.element_at(scen, F.col("sid") + 1)
    return agg.select(
        "course_id",
        lookup["grace_seconds"].alias("grace_seconds"),
        lookup["enforce_attendance"].alias("enforce_attendance"),
        lookup["enforce_version"].alias("enforce_version"),
        "students", "mean_total", "raised", "lowered",
    )
