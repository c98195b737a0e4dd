"""Item analysis: how well a quiz problem separates students, and how reliable a file's total is.

Everything follows from sums of scores, their squares and products, which tasks
add up apart and then merge. The sums are whole numbers of billionths, so equal
scores have no variance at all, in whatever order they are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE = ["course_id", "file"]


def _spread(count: Column, total: Column, squares: Column) -> Column:
    """The squared number of values times their variance; null where all are within a billionth."""
    spread = count * squares - total * total
    return F.when(4 * spread > count * count, spread.cast("double"))


def quiz_item_analysis(best: DataFrame) -> DataFrame:
    """One row per file and problem. A student of the file without a score on a problem has 0 there."""
    scores = best.select(*FILE, "email", "problem_id", F.round(F.col("best_score") * 1e9).cast("decimal(38,0)").alias("x"))
    totals = scores.groupBy(*FILE, "email").agg(F.sum("x").alias("t"))
    files = totals.groupBy(*FILE).agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("n"), F.sum("t").alias("t"),
                                      F.sum(F.col("t") * F.col("t")).alias("tt"))
    problems = scores.join(totals, [*FILE, "email"]).groupBy(*FILE, "problem_id").agg(
        F.sum("x").alias("x"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("t")).alias("xt"))
    n, x, xx, xt, t, tt = (F.col(c) for c in ("n", "x", "xx", "xt", "t", "tt"))
    others = t - x  # the sum over all other problems
    together = (n * (xt - xx) - x * others).cast("double")
    file = Window.partitionBy(*FILE)
    own, rest, whole = _spread(n, x, xx), _spread(n, others, tt - 2 * xt + xx), _spread(n, t, tt)
    k = F.count(F.lit(1)).over(file)
    alpha = F.when(k > 1, k / (k - 1) * (1 - F.sum(F.coalesce(own, F.lit(0.0))).over(file) / whole))
    return problems.join(files, FILE).select(
        *FILE, "problem_id", n.cast("bigint").alias("students"),
        F.round(together / F.sqrt(own) / F.sqrt(rest), 6).alias("discrimination"), F.round(alpha, 6).alias("alpha"))
