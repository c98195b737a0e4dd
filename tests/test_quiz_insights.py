"""Item analysis, equating, grade history and similar code on small tables worked out another way.

All students, scores and code are made up for the tests.
"""

import datetime as dt
import itertools

import numpy as np
import pytest

from gradeframe.operators import equating, history, items, leaks

BEST = "course_id string, file string, email string, problem_id bigint, best_score double"


def best_rows(rng, course, students, files):
    """Scores of students who each sat one or two files; some problems are left out."""
    rows = []
    for s in range(students):
        for f in rng.choice(len(files), min(len(files), 1 + s % 2), replace=False):
            rows += [(course, f"f{f}", f"s{s}", p, float(rng.choice([0, .25, .5, .875, 1]))) for p in files[f] if rng.random() < 0.8]
    return rows


def test_item_analysis_equals_numpy(spark):
    rows = best_rows(np.random.default_rng(1), "A", 60, [[1, 2, 3, 4], [3, 5]])
    rows += [("B", "one student", "x", 1, 0.5), ("B", "one student", "x", 2, 0.1), ("B", "one problem", "x", 1, 0.5), ("B", "one problem", "y", 1, 1.0)]
    rows += [("B", "equal scores", e, p, 0.1 * p) for e in ("x", "y", "z") for p in (1, 2, 3)]
    found = {(r.course_id, r.file, r.problem_id): (r.students, r.discrimination, r.alpha)
             for r in items.quiz_item_analysis(spark.createDataFrame(rows, BEST).repartition(9)).collect()}
    for course, file in {r[:2] for r in rows}:
        mine = [r for r in rows if r[:2] == (course, file)]
        emails, problems = sorted({r[2] for r in mine}), sorted({r[3] for r in mine})
        grid = np.zeros((len(emails), len(problems)))
        for r in mine:
            grid[emails.index(r[2]), problems.index(r[3])] = r[4]
        if course == "B":
            assert all(found[course, file, p] == (len(emails), None, None) for p in problems)
            continue
        alpha = len(problems) / (len(problems) - 1) * (1 - grid.var(0).sum() / grid.sum(1).var())
        for k, p in enumerate(problems):
            want = np.corrcoef(grid[:, k], grid.sum(1) - grid[:, k])[0, 1]
            assert found[course, file, p] == (len(emails), pytest.approx(want, abs=1e-6), pytest.approx(alpha, abs=1e-6))


def exact_fit(answered, scores):
    """Plain gradient descent on all parameters at once."""
    students, problems = answered.shape
    a, e = np.zeros(students), np.zeros(problems)
    for _ in range(60_000):
        rest = answered * (1 / (1 + np.exp(-(a[:, None] + e))) - scores)
        da, de = rest.sum(1) + a, rest.sum(0) + e
        a, e = a - da / (1 + problems / 2), e - de / (1 + students / 2)
        if max(np.abs(da).max(), np.abs(de).max()) < 1e-10:
            break
    return (1 / (1 + np.exp(-(a[:, None] + e)))).mean(1)


def test_equated_totals_equal_an_exact_solver(spark):
    rng = np.random.default_rng(2)
    rows = best_rows(rng, "A", 80, [[1, 2, 3], [3, 4, 5, 6], [7]]) + best_rows(rng, "B", 5, [[1, 2]])
    rows += [("C", "f", f"s{k}", p, 1.5) for k in range(40) for p in (1, 2)]  # everyone has everything right
    best = spark.createDataFrame(rows, BEST)
    totals = best.select("course_id", "file", "email").distinct()
    best_totals = totals.selectExpr("course_id", "email", "0.5D AS best_total").distinct()
    found = {(r.course_id, r.email): (r.problems, r.equated_total) for r in equating.equated_totals(best, totals, best_totals).collect()}
    assert len(found) == len({(r[0], r[2]) for r in rows})
    for course in "ABC":
        mine = [r for r in rows if r[0] == course]
        emails, problems = sorted({r[2] for r in mine}), sorted({r[3] for r in mine})
        answered, scores = np.zeros((len(emails), len(problems))), np.zeros((len(emails), len(problems)))
        of_file = {f: {r[3] for r in mine if r[1] == f} for f in {r[1] for r in mine}}
        for _, file, email, problem, score in mine:
            i, j = emails.index(email), problems.index(problem)
            answered[i, [problems.index(p) for p in of_file[file]]] = 1
            scores[i, j] = max(scores[i, j], min(score, 1))
        for i, want in enumerate(exact_fit(answered, scores)):
            assert found[course, emails[i]] == (answered[i].sum(), pytest.approx(want, rel=1e-6))


def test_grade_versions_have_no_gaps(spark):
    day = [dt.datetime(2022, 10, d) for d in range(1, 9)]
    uploads = [("A", "f1", day[3]), ("A", "f1", day[1]), ("A", "f2", day[2]), ("A", "f3", day[2]), ("A", "f4", day[5])]
    totals = [("A", "x", "f1", 0.5), ("A", "x", "f3", 0.75), ("A", "x", "f2", 0.75), ("A", "x", "f4", 0.6), ("A", "x", "unlisted", 1.0),
              ("A", "y", "f4", 0.0), ("A", "y", "unlisted", 0.0), (None, "y", "f4", 1.0)]
    found = history.total_versions(
        spark.createDataFrame(totals, "course_id string, email string, file string, total double"),
        spark.createDataFrame(uploads, "course_id string, file string, uploaded_at timestamp_ntz")).where("course_id = 'A'")
    assert [tuple(r) for r in found.orderBy("email", "version").collect()] == [
        ("A", "x", 1, day[1], day[2], False, "f1", 0.5), ("A", "x", 2, day[2], None, False, "f2", 0.75),
        ("A", "x", 3, None, None, True, "unlisted", 1.0), ("A", "y", 1, day[5], None, True, "f4", 0.0)]


def test_trend_over_slots_uses_first_tries_and_mean_ranks(spark):
    day = [dt.datetime(2022, 10, d, 9) for d in range(1, 5)]
    # made-up attempts: email, slot, minutes after its start, score, kept
    attempts = [("a", 0, 5, 0.2, True), ("a", 2, 5, 1.0, True), ("b", 0, 6, 0.4, True), ("b", 0, 6, 0.3, True),
                ("c", 1, 5, 0.3, True), ("d", 2, 1, 0.1, False), ("d", 2, 9, 0.8, True), (None, 2, 1, 0.0, True)]
    rows = [("C", 7, e, day[s], day[s] + dt.timedelta(minutes=m), x, k) for e, s, m, x, k in attempts * 2]
    rows += [("C", 8, "a", day[0], day[0], 0.5, True), ("C", 9, "a", None, day[0], 0.5, True)]
    flagged = spark.createDataFrame(rows, "course_id string, problem_id bigint, email string, slot_start timestamp_ntz, "
                                          "submitted timestamp_ntz, score double, kept boolean")
    found = {r.problem_id: r for r in leaks.slot_leak_trend(flagged).collect()}
    # first tries: a 0.2 and b 0.3 in slot 0, c 0.3 in slot 1, d 0.8 in slot 2
    trend = np.corrcoef([1.5, 1.5, 3, 4], [1, 2.5, 2.5, 4])[0, 1]
    assert tuple(found[7])[2:4] == (4, 3)
    assert tuple(found[7])[4:] == pytest.approx((0.25, 0.8, trend, trend * 3 ** 0.5), abs=1e-6)
    assert tuple(found[8])[2:] == (1, 1, 0.5, 0.5, None, None)
    assert set(found) == {7, 8}
