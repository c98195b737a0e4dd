"""Dropping the rows of a table that an operator has decided against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(docs: DataFrame, found: DataFrame, doc_id: str, digest: Column) -> DataFrame:
    """The rows of ``docs`` that ``found`` marks as ``kept``, with all their columns.

    A row is known by its ``doc_id`` and the ``digest`` of its text. Rows that
    share both are copies, of which one stays.
    """
    stay = found.groupBy(F.col("doc_id").alias("stay_id"), F.col("digest").alias("stay_digest")).agg(
        F.max("kept").alias("stays"), F.count(F.lit(1)).alias("same_rows")).where("stays")
    both = docs.alias("docs").join(stay.alias("found"), F.col(f"docs.{doc_id}").eqNullSafe(F.col("found.stay_id")) & (
        digest == F.col("found.stay_digest")))
    once = both.where("found.same_rows = 1").select("docs.*")
    several = both.where("found.same_rows > 1").select(F.struct("docs.*").alias("row"), "found.stay_id", "found.stay_digest")
    return once.unionByName(several.dropDuplicates(["stay_id", "stay_digest"]).select("row.*"))
