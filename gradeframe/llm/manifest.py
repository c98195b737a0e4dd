"""A Merkle manifest of a table: one digest that proves every row.

Each row is a leaf. The leaves of one language form a tree, and so do the roots
of these trees. Most of a tree is never written down: only every sixth level is
stored. Between two stored levels lie aligned subtrees of at most 64 nodes. A
proof needs the nodes inside them, so they are computed again from the stored
nodes below, one subtree at a time, and forgotten once the siblings are read off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeframe.llm.store import stored

#: Levels from one stored level to the next.
STORED_EVERY = 6

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Manifest:
    """The stored levels, leaves first: of the trees by language, and of the tree above them."""

    languages: list[DataFrame]
    top: list[DataFrame]


def row_digest(*columns: str) -> Column:
    """SHA-256 of the values, each led by its length in bytes; ``-`` stands for null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def interior(nodes: list[str], levels: int) -> list[list[str]]:
    """``nodes`` and the ``levels`` levels above them; a last node without a partner is hashed alone."""
    found = [nodes]
    for _ in range(levels):
        nodes = [hashlib.sha256("".join(nodes[k:k + 2]).encode()).hexdigest() for k in range(0, len(nodes), 2)]
        found.append(nodes)
    return found


def _height(nodes: int) -> int:
    """Levels above so many nodes up to the next stored level, or to the root."""
    return min(STORED_EVERY, (nodes - 1).bit_length())


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the position of each node in its ``tree``, and ``nodes``, their number.

    The nodes are sorted over many tasks. A tree that spans several of them counts
    on from one to the next, so no task sees a whole tree.
    """
    ordered = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    tree = Window.partitionBy("tree")
    runs = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("run")).select(
        "tree", "part", F.sum("run").over(tree).alias("nodes"),
        (F.sum("run").over(tree.orderBy("part")) - F.col("run") - F.col("first")).alias("shift"))
    return stored(ordered.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "part", "row", "shift"))


def _subtrees(level: DataFrame, *more: str) -> DataFrame:
    """The stored nodes below each node of the next stored level, in order."""
    return level.groupBy("tree", F.shiftright("place", STORED_EVERY).alias("place")).agg(
        F.max("nodes").alias("nodes"), F.array_sort(F.collect_list(F.struct("place", "digest", *more))).alias("below"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels from the leaves to the root of each tree."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [interior([n["digest"] for n in below], _height(nodes))[-1][0]
                     for nodes, below in zip(batch["nodes"].to_pylist(), batch["below"].to_pylist())]
            yield pa.RecordBatch.from_pydict({"tree": batch["tree"], "place": batch["place"], "digest": roots, "nodes": [
                -(-n >> STORED_EVERY) for n in batch["nodes"].to_pylist()]})

    levels, most = [leaves], leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        levels.append(stored(_subtrees(levels[-1]).mapInArrow(fold, "tree string, place bigint, digest string, nodes bigint")))
        most = -(-most >> STORED_EVERY)
    return levels


def build(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, doc_id: str = "doc_id", lang: str = "lang") -> Manifest:
    """The manifest of all rows of ``docs``; only ``columns`` are read.

    Leaves stand in the order of ``doc_id``, rows without one first; rows that
    share an id follow their digests. Null is a language of its own, before all
    others. Repeated rows are leaves each. An empty table has no root.
    """
    leaves = stored(docs.select(F.col(doc_id).alias("doc_id"), row_digest(*columns).alias("digest"), F.coalesce(
        F.concat(F.lit("="), F.col(lang).cast("string")), F.lit("")).alias("tree")))
    languages = _levels(_numbered(leaves, "doc_id", "digest"))
    roots = languages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest")
    return Manifest(languages, _levels(_numbered(roots, "language")))


def _descend(levels: list[DataFrame], paths: DataFrame, carried: list[str], payload: list[str]) -> DataFrame:
    """From the paths of the roots to those of the leaves, from one stored level to the one below.

    ``paths`` has ``tree``, ``place``, ``siblings``, ``on_left`` and the columns
    ``carried`` down to all leaves; ``payload`` are further columns of the leaves.
    """
    for number in range(len(levels) - 1, 0, -1):
        more = payload if number == 1 else []
        blocks = _subtrees(levels[number - 1], *more).join(paths, ["tree", "place"])
        kept = [f"{c} {levels[0].schema[c].dataType.simpleString()}" for c in more]
        paths = blocks.select("tree", "nodes", "below", "siblings", "on_left", *carried).mapInArrow(
            _siblings(carried, more), ", ".join(["tree string, place bigint, digest string", *[f"{c} string" for c in carried],
                                                 "siblings array<string>, on_left array<boolean>", *kept]))
        if number > 1:
            paths = paths.drop("digest")
    if len(levels) == 1:
        paths = levels[0].select("tree", "place", "digest", *payload).join(paths, ["tree", "place"])
    return paths


def _siblings(carried: list[str], more: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads the siblings of all nodes of a subtree off its interior."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1) for batch in batches for k in range(len(batch))):
            one = row.to_pylist()[0]
            below, height = one["below"], _height(one["nodes"])
            inside = interior([n["digest"] for n in below], height)
            siblings, on_left = [], []
            for k in range(len(below)):
                beside = [(inside[up], (k >> up) ^ 1) for up in range(height)]
                siblings.append([nodes[at] if at < len(nodes) else "" for nodes, at in beside] + one["siblings"])
                on_left.append([k >> up & 1 == 1 for up in range(height)] + one["on_left"])
            place, digest, *others = row["below"].flatten().flatten()
            yield pa.RecordBatch.from_pydict({
                "tree": [one["tree"]] * len(below), "place": place, "digest": digest,
                **{c: [one[c]] * len(below) for c in carried}, "siblings": pa.array(siblings, pa.list_(pa.string())),
                "on_left": pa.array(on_left, pa.list_(pa.bool_())), **dict(zip(more, others))})

    return run


def proofs(manifest: Manifest) -> DataFrame:
    """One row per leaf: ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``
    and, from the leaf up, ``siblings`` (empty where a node has none) and whether
    each stands ``on_left``."""
    return _proofs(manifest, ["doc_id"])


def _proofs(manifest: Manifest, payload: list[str]) -> DataFrame:
    start = manifest.top[-1].select("tree", "place", F.col("digest").alias("root"), F.array().cast("array<string>").alias(
        "siblings"), F.array().cast("array<boolean>").alias("on_left"))
    tops = _descend(manifest.top, start, ["root"], ["language"]).select(
        F.col("language").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"), "root",
        "siblings", "on_left")
    return _descend(manifest.languages, tops, ["subroot", "root"], payload).select(
        F.col("digest").alias("leaf"), "subroot", "root", "siblings", "on_left", *payload)


def root_of(leaf: str) -> Column:
    """The root that the digest in column ``leaf`` leads to with the siblings of its row."""
    return F.aggregate(F.arrays_zip("siblings", "on_left"), F.col(leaf), lambda node, beside: F.sha2(F.when(
        beside["on_left"], F.concat(beside["siblings"], node)).otherwise(F.concat(node, beside["siblings"])), 256))


def verify(manifest: Manifest, docs: DataFrame, columns: tuple[str, ...] = COLUMNS, doc_id: str = "doc_id") -> DataFrame:
    """The ``proofs``, with ``folded_root`` and ``verified``: whether ``docs``, a
    later copy of the table, still has each row of the manifest unchanged.

    ``folded_root`` is what the row with that id leads to now; where several share
    the id, an unchanged one counts first. It is null where no row has the id.
    """
    now = stored(docs.select(F.col(doc_id).alias("now_id"), row_digest(*columns).alias("now")))
    leaves = manifest.languages[0]
    same_id = F.col("doc_id").eqNullSafe(F.col("now_id"))
    unchanged = leaves.join(now.distinct(), same_id & (F.col("digest") == F.col("now")), "left").drop("now_id")
    changed = now.groupBy("now_id").agg(F.min("now").alias("changed"))
    found = unchanged.join(changed, same_id, "left").withColumn("now", F.coalesce("now", "changed")).drop("now_id", "changed")
    return _proofs(replace(manifest, languages=[found, *manifest.languages[1:]]), ["doc_id", "now"]).withColumn(
        "folded_root", root_of("now")).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("now")
