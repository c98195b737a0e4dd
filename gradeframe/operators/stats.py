"""Distribution statistics that stay distributed when one group is huge.

* ``exact_percentiles`` counts each group's distinct values where they are, merges
  the counts and reads nearest-rank percentiles off them.
* ``equal_width_histogram`` counts values into fixed bins with one partial
  aggregation and supplies empty bins from a generated sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_rank(value: str, level: float) -> Column:
    """The value at rank ``ceil(level * n)`` of ``n`` in ascending order, as an aggregate; nulls don't count."""
    return F.expr(f"percentile_disc({float(level)}D) WITHIN GROUP (ORDER BY `{value}`)")


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str, levels: list[float]) -> DataFrame:
    """Nearest-rank percentiles: columns ``group_cols``, ``q``, ``n`` and ``value``."""
    found = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.struct(F.lit(float(q)).alias("q"), nearest_rank(value_col, q).alias("value")) for q in levels]).alias("at"))
    return found.select(*group_cols, "n", F.inline("at")).select(*group_cols, "q", "n", F.col("value").cast(df.schema[value_col].dataType))


def equal_width_histogram(df: DataFrame, group_cols: list[str], value_col: str, bins: int = 15) -> DataFrame:
    """Equal-width counts over each group's observed range; bin i covers
    [lo + (i-1)w, lo + iw), the last bin also holds the maximum. When all values
    are equal the range is value +/- 0.5. Empty bins give 0."""
    g = list(group_cols)
    vals = df.where(F.col(value_col).isNotNull()).select(*g, F.col(value_col).alias("v"))
    rng = vals.groupBy(*g).agg(F.min("v").alias("_min"), F.max("v").alias("_max")).select(
        *g,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))

    def edge(i):
        return F.col("lo") + i * F.col("w")

    cand = F.least(F.lit(bins), F.greatest(F.lit(1), (F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1)
                                            .cast("int")))
    # floor() can land one bin off at an edge; compare against the edges themselves
    b = (
        F.when((F.col("_c") < bins) & (F.col("v") >= edge(F.col("_c"))), F.col("_c") + 1)
        .when((F.col("_c") > 1) & (F.col("v") < edge(F.col("_c") - 1)), F.col("_c") - 1)
        .otherwise(F.col("_c"))
    )
    counts = (
        vals.join(rng, g).withColumn("_c", cand).withColumn("bin", b)
        .groupBy(*g, "bin").agg(F.count(F.lit(1)).alias("n"))
    )
    all_bins = rng.select(*g, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        all_bins.join(counts, [*g, "bin"], "left")
        .select(*g, F.col("bin").cast("int").alias("bin"),
                (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
                (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
                F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )
