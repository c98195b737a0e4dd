"""Jobs without reference SQL, checked against brute-force Python versions."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gradeframe import jobs
from gradeframe.operators import analytics, stats, whatif
from gradeframe.plans.quiz import QuizPlan
from gradeframe.policy import QuizPolicy
from gradeframe.sources.tables import CourseTables


def test_identity_clusters_match_union_find(spark, data_root):
    root = str(data_root / "odd")
    t = CourseTables.load(spark, root)
    rows = []
    for r in t.gradebook.where("row_no >= 2").select("login", "student_num").collect():
        rows.append([("login:" + r[0]) if r[0] else None, ("num:" + str(r[1])) if r[1] is not None else None])
    for tab in (t.roster, t.attendance):
        for r in tab.select("login", "email", "student_num").collect():
            email = r[1].strip().lower() if r[1] is not None else None
            rows.append([("login:" + r[0]) if r[0] else None, ("email:" + email) if email else None,
                         ("num:" + str(r[2])) if r[2] is not None else None])
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in rows:
        ids = [i for i in ids if i]
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r[0]: (r[1], r[2]) for r in jobs.student_identity_clusters(spark, root).collect()}
    assert got == want


def test_approx_distinct_submitters(spark, data_root):
    root = str(data_root / "sf0.01")
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_distinct_submitters(spark, root).collect()}
    subs = CourseTables.load(spark, root).quiz_submissions
    exact = {(r[0], r[1]): (r[2], r[3]) for r in subs.groupBy("course_id", "file").agg(
        F.count_distinct("email"), F.count(F.lit(1))).collect()}
    assert got.keys() == exact.keys()
    for k, (est, rows) in got.items():
        n, rows_exact = exact[k]
        assert rows == rows_exact
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


def test_approx_total_quantiles_rank_bounds(spark, data_root):
    root = str(data_root / "sf0.01")
    p = jobs.plan(spark, root)
    totals = defaultdict(list)
    for r in p.file_totals.select("course_id", "total").collect():
        totals[r[0]].append(r[1])
    for r in jobs.approx_total_quantiles(spark, root).collect():
        vals = sorted(totals[r["course_id"]])
        n = len(vals)
        assert r["n"] == n
        target = max(1, math.ceil(r["q"] * n))
        if n <= 100:
            assert r["value"] == vals[target - 1]
        else:
            lo, hi = math.floor(target - 0.01 * n), math.ceil(target + 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
            assert any(lo <= k <= hi for k in ranks)


@pytest.mark.parametrize("seed", [1, 3, 64])
def test_exact_percentiles_match_nearest_rank(spark, seed):
    import random
    rnd = random.Random(seed)
    # made-up values with heavy ties and one large group
    rows = [("a", float(rnd.randint(0, 40))) for _ in range(700)] + [("b", 1.0)] + [
        ("c", float(rnd.random())) for _ in range(37)]
    df = spark.createDataFrame(rows, "g string, v double")
    levels = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in stats.exact_percentiles(df, ["g"], "v", levels).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    for g, vals in groups.items():
        vals.sort()
        for q in levels:
            assert got[(g, q)] == vals[max(1, math.ceil(q * len(vals))) - 1]


def test_policy_what_if_matches_separate_runs(spark, data_root):
    root = str(data_root / "sf0.001")
    t = CourseTables.load(spark, root)
    base = QuizPlan(t)
    got = {(r["course_id"], r["grace_seconds"], r["enforce_attendance"], r["enforce_version"]): r
           for r in whatif.policy_what_if(base.landed_rows, t.attendance).collect()}
    baseline = {(r[0], r[1]): r[2] for r in base.best_totals.select("course_id", "email", "best_total").collect()}
    for g, a, v in whatif.DEFAULT_SCENARIOS:
        plan = QuizPlan(t, QuizPolicy(grace_seconds=g, enforce_attendance=a, enforce_version=v))
        totals = {(r[0], r[1]): r[2] for r in plan.best_totals.select("course_id", "email", "best_total").collect()}
        courses = {c for c, _ in totals} | {c for c, _ in baseline}
        for course in courses:
            mine = {e: x for (c, e), x in totals.items() if c == course}
            ref = {e: x for (c, e), x in baseline.items() if c == course}
            row = got[(course, g, a, v)]
            assert row["students"] == len(mine)
            keys = set(mine) | set(ref)
            raised = sum(1 for e in keys if e in mine and (e not in ref or mine[e] > ref[e]))
            lowered = sum(1 for e in keys if e in ref and (e not in mine or mine[e] < ref[e]))
            assert (row["raised"], row["lowered"]) == (raised, lowered)
            if mine:
                assert row["mean_total"] == pytest.approx(sum(mine.values()) / len(mine))


def test_course_top_scorers_keeps_ties(spark, data_root):
    root = str(data_root / "sf0.01")
    best = jobs.best_totals(spark, root).collect()
    by_course = defaultdict(list)
    for r in best:
        by_course[r["course_id"]].append(r["best_total"])
    got = analytics.course_top_scorers(spark.createDataFrame(best)).collect()
    for r in got:
        assert r["rank"] == 1 + sum(1 for v in by_course[r["course_id"]] if v > r["best_total"])
    want = sum(1 for c, vals in by_course.items() for v in vals if 1 + sum(1 for w in vals if w > v) <= 10)
    assert len(got) == want
