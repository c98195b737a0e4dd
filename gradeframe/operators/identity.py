"""Student identity resolution across gradebooks, rosters and attendance sheets.

Logins, normalised emails and student numbers that appear on one input row
belong to one person; links are transitive. The connected components are found
with iterated minimum-label propagation over an edge table: every round is one
join and one aggregation (with map-side combine), so a hub identifier shared by
many rows never lands in one task. Each round's labels are checkpointed to the
session's checkpoint folder to cut the lineage; the loop stops when no label
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeframe.functions import format_id


def _ident(prefix: str, col: F.Column) -> F.Column:
    return F.when(col.isNotNull() & (col != F.lit("")), F.concat(F.lit(prefix), col))


def _email_id(email: str) -> F.Column:
    return _ident("email:", F.lower(F.regexp_replace(F.col(email), r"^\s+|\s+$", "")))


def identity_rows(gradebook: DataFrame, roster: DataFrame, attendance: DataFrame) -> DataFrame:
    """One array of identifiers per input row (nulls and empty texts dropped)."""
    login = _ident("login:", F.col("login"))
    num = _ident("num:", format_id("student_num"))
    gb = gradebook.where(F.col("row_no") >= 2).select(F.array(login, num).alias("ids"))
    ro = roster.select(F.array(login, _email_id("email"), num).alias("ids"))
    at = attendance.select(F.array(login, _email_id("email"), num).alias("ids"))
    return gb.unionByName(ro).unionByName(at).select(F.array_distinct(F.array_compact("ids")).alias("ids")).where(
        F.size("ids") > 0)


def identity_edges(rows: DataFrame) -> DataFrame:
    """Undirected edges linking each identifier of a row to the row's smallest one."""
    star = rows.select(F.array_min("ids").alias("hub"), F.explode("ids").alias("node"))
    fwd = star.select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    back = star.select(F.col("hub").alias("src"), F.col("node").alias("dst"))
    return fwd.unionByName(back).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)`` with label = the smallest node of its component."""
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint(eager=True)
    edges = edges.checkpoint(eager=True)
    while True:
        pushed = edges.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label")
        new = labels.unionByName(pushed).groupBy("node").agg(F.min("label").alias("label")).checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def student_identity_clusters(gradebook: DataFrame, roster: DataFrame, attendance: DataFrame) -> DataFrame:
    rows = identity_rows(gradebook, roster, attendance)
    nodes = rows.select(F.explode("ids").alias("node"))
    labels = connected_components(nodes, identity_edges(rows))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("identifier"), F.col("label").alias("cluster"), "size")
