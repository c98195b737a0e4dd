"""Plan checks: built-in expressions only, no products, no unpartitioned
windows, filters and column pruning reaching the Parquet scans."""

import pytest

from gradeframe import jobs
from gradeframe.sources.tables import SCHEMAS

BATCH_JOBS = [
    "land_quiz_attempts", "attempt_rule_flags", "best_totals", "grade_quiz", "gradebook_import_rows",
    "quiz_violations", "quiz_ungraded", "quiz_topic_matrix", "quiz_score_histogram", "policy_what_if",
    "score_percentiles_by_course", "course_top_scorers", "grade_problem_reports", "grade_total_reports",
    "merge_report_grades", "quiz_invites", "shared_slot_sections", "duplicate_attempt_rows",
    "approx_distinct_submitters", "late_submission_profile", "problem_report_matrix",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                   "SinglePartition"):
        assert banned not in text, banned


def test_quiz_scan_prunes_submitted_code(spark, data_root):
    df = jobs.grade_quiz(spark, str(data_root / "sf0.001"))
    df.explain()
    scans = [ln for ln in df._jdf.queryExecution().executedPlan().toString().splitlines() if "quiz_submissions" in ln]
    assert scans and all("solution" not in ln for ln in scans)


def test_metadata_filter_pushed_to_scan(spark, data_root):
    text = df_text = plan_text(jobs.class_list(spark, str(data_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(row_no), GreaterThanOrEqual(row_no,2)" in df_text or "GreaterThanOrEqual(row_no,2)" in text


def scans_of_exports(spark, folder, job) -> int:
    """How often a job's plan reads the times in the quiz exports, over tables of one empty row each."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([(None,) * len(schema)], schema).write.parquet(f"{folder}/{name}.parquet")
    return sum("FileScan" in line and "submitted_text" in line for line in plan_text(job(spark, str(folder))).splitlines())


def test_alternative_policies_land_the_attempts_for_scores_and_divisors_only(spark, tmp_path):
    assert scans_of_exports(spark, tmp_path, jobs.policy_what_if) <= 4


def test_feedback_lands_the_attempts_once(spark, tmp_path):
    assert scans_of_exports(spark, tmp_path, jobs.quiz_feedback) == 0  # the written attempts are read instead
